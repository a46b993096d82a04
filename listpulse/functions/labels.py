"""Format and parse label values and the ``series`` string that identifies a sample within its metric.

A series has the form ``a="x",b="y"``: labels sorted by name, with backslashes, double quotes and
newlines escaped. Unlike a map, a string can be used as a grouping, join or sort key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Decoder = Callable[[Column], Column]

NULL_LABEL = "None"

# Matches a label value between its quotes. Possessive quantifiers avoid backtracking on long values.
ESCAPED_TEXT_PATTERN = r'(?:[^"\\\n]++|\\[\\"n])*+'

# Matches one label, capturing its name and its escaped value.
LABEL_PATTERN = rf'\b(\w++)="({ESCAPED_TEXT_PATTERN})"'


def label_text(value: Column) -> Column:
    """Cast a value to a label string, mapping null to ``"None"``."""
    return F.coalesce(value.cast("string"), F.lit(NULL_LABEL))


def flag_text(flag: Column) -> Column:
    """Format a boolean as ``"true"`` or ``"false"``, treating null as false."""
    return F.when(flag, "true").otherwise("false")


def make_code_decoder(code_to_name: Mapping[int, str]) -> Decoder:
    """Return a decoder that maps known codes to their names and casts unknown codes to strings."""

    def decode(code: Column) -> Column:
        cases = [
            F.when(code == known_code, name)
            for known_code, name in code_to_name.items()
        ]
        return F.coalesce(*cases, label_text(code))

    return decode


def escape(text: Column) -> Column:
    """Escape backslashes, double quotes and newlines in a label value."""
    return _apply_replacements(text, ("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


def unescape(text: Column) -> Column:
    """Unescape a label value produced by :func:`escape`."""
    # Replace escaped backslashes with the placeholder \b first, so that \\n is not decoded as a newline.
    return _apply_replacements(
        text, ("\\\\", "\\b"), ("\\n", "\n"), ('\\"', '"'), ("\\b", "\\")
    )


def format_series(labels: Mapping[str, Column]) -> Column:
    """Build the series string from non-null label values. It is empty if there are no labels."""
    pairs = [
        F.concat(F.lit(f'{name}="'), escape(labels[name]), F.lit('"'))
        for name in sorted(labels)
    ]
    return F.concat_ws(",", *pairs)


def extract_label_names(series: Column) -> Column:
    """Return the names of the labels in a series, in order."""
    return F.regexp_extract_all(series, F.lit(LABEL_PATTERN), 1)


def parse_labels(series: Column) -> Column:
    """Parse the output of :func:`format_series` into a name-to-value map, or null if a name is duplicated."""
    names = extract_label_names(series)
    values = F.regexp_extract_all(series, F.lit(LABEL_PATTERN), 2)
    return F.when(
        F.array_distinct(names) == names,
        F.map_from_arrays(names, F.transform(values, unescape)),
    )


def _apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
