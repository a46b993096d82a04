"""Validation and normalization of email addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_plausible(email: Column) -> Column:
    """Return whether the email contains an ``@`` followed by at least one character and then a dot.

    The check is deliberately lenient: it only filters out local accounts such as ``root@localhost``.
    Using two substring searches keeps it linear in the string length.
    """
    at_position = F.instr(email, "@")
    return (at_position > 0) & (F.position(F.lit("."), email, at_position + 2) > 0)


def fold(email: Column) -> Column:
    """Normalize an email by trimming spaces and lowercasing ASCII letters only."""
    return _lower_ascii(F.trim(email))


def provider(email: Column) -> Column:
    """Return the unnormalized domain after the last ``@``, or null if there is no ``@``."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))


def recipient_domain(email: Column) -> Column:
    """Return the domain with ASCII letters lowercased, or an empty string if there is no domain."""
    return F.coalesce(_lower_ascii(provider(email)), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
