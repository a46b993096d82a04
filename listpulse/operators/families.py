"""Gauge metric family definitions, in the order a scrape computes and emits them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from listpulse.functions.labels import Decoder, make_code_decoder, flag_text, label_text
from listpulse.sources.schemas import MEMBER, ROLES


@dataclass(frozen=True)
class Label:
    """A metric label: its name, its source column and the decoder that converts that column to a string."""

    name: str
    column: str
    decode: Decoder = label_text


@dataclass(frozen=True)
class RowCount:
    """Specification of a row count on one table, grouped by labels.

    ``where`` is a SQL predicate on the ``tested`` columns and ``as_of``, the scrape timestamp.
    """

    table: str
    labels: tuple[Label, ...] = ()
    where: str = "true"
    tested: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The source columns required to compute the count."""
        return tuple(
            dict.fromkeys([*(label.column for label in self.labels), *self.tested])
        )


@dataclass(frozen=True, eq=False)
class MetricFamily:
    """A gauge family. ``reads`` maps tables to required columns; ``count`` is set for simple row counts."""

    name: str
    help: str
    reads: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    count: RowCount | None = None


def counted(name: str, help: str, row_count: RowCount) -> MetricFamily:
    """Build a metric family from a row count specification."""
    return MetricFamily(name, help, {row_count.table: row_count.columns}, row_count)


def _ban_scope(list_id: Column) -> Column:
    return F.when(list_id.isNull(), "site").otherwise("list")


_LIST_ID_LABEL = Label("list_id", "list_id")
_LIST_TIMESTAMP_COLUMNS = {"mailinglist": ("list_id", "last_post_at", "created_at")}

PENDING_REQUESTS = MetricFamily(
    "pending_requests_total",
    "Requests waiting for a moderator, by list and type",
    {"_request": ("mailing_list_id", "request_type"), "mailinglist": ("id", "list_id")},
)
LAST_POST = MetricFamily(
    "list_last_post_timestamp",
    "Epoch seconds of a list's latest post, 0 without one",
    _LIST_TIMESTAMP_COLUMNS,
)
CREATED = MetricFamily(
    "list_created_timestamp",
    "Epoch seconds at which a list was set up, 0 if unknown",
    _LIST_TIMESTAMP_COLUMNS,
)
FILTERED_MEMBERS = MetricFamily(
    "filtered_members_total",
    "Different verified emails that subscribe to a list outside the filter's exclusions",
    {
        "member": ("list_id", "role", "address_id"),
        "address": ("id", "email", "verified_on"),
    },
)
UP = MetricFamily("exporter_up", "1 if the scrape computed every family, otherwise 0")
DURATION = MetricFamily(
    "scrape_duration_seconds",
    "Seconds from opening the source until the last family was computed",
)

DATA_FAMILIES = (
    counted("domains_total", "Mail domains that the server knows", RowCount("domain")),
    counted(
        "lists_total",
        "Lists by mail host",
        RowCount("mailinglist", (Label("domain", "mail_host"),)),
    ),
    counted(
        "members_total",
        "Memberships by list and role",
        RowCount(
            "member", (_LIST_ID_LABEL, Label("role", "role", make_code_decoder(ROLES)))
        ),
    ),
    counted("users_total", "User accounts", RowCount("user")),
    PENDING_REQUESTS,
    counted(
        "bouncing_members_total",
        "Members whose mail is bouncing, by list",
        RowCount(
            "member",
            (_LIST_ID_LABEL,),
            f"role = {MEMBER} AND bounce_score > 0",
            ("role", "bounce_score"),
        ),
    ),
    counted(
        "bounce_events_total",
        "Recorded bounces by list and processing state",
        RowCount(
            "bounceevent", (_LIST_ID_LABEL, Label("processed", "processed", flag_text))
        ),
    ),
    counted(
        "bans_total",
        "Bans for the whole site and for single lists",
        RowCount("ban", (Label("scope", "list_id", _ban_scope),)),
    ),
    counted(
        "header_matches_total",
        "Rules that test a mail header, by header",
        RowCount("headermatch", (Label("header", "header"),)),
    ),
    counted(
        "content_filters_total",
        "Rules that filter message content",
        RowCount("contentfilter"),
    ),
    counted(
        "acceptable_aliases_total",
        "Aliases under which lists accept posts",
        RowCount("acceptablealias"),
    ),
    counted(
        "lists_emergency_total",
        "Lists that hold all posts because of an emergency",
        RowCount("mailinglist", where="emergency", tested=("emergency",)),
    ),
    counted("addresses_total", "Stored addresses", RowCount("address")),
    counted(
        "addresses_verified_total",
        "Stored addresses that their owner has confirmed",
        RowCount("address", where="verified_on IS NOT NULL", tested=("verified_on",)),
    ),
    counted(
        "pending_tokens_total",
        "Confirmation tokens that can still be used",
        RowCount(
            "pended", where="expiration_date > as_of", tested=("expiration_date",)
        ),
    ),
    counted(
        "pending_tokens_expired_total",
        "Confirmation tokens that have run out and await clean-up",
        RowCount(
            "pended", where="expiration_date <= as_of", tested=("expiration_date",)
        ),
    ),
    counted("messages_total", "Stored messages", RowCount("message")),
    counted(
        "workflow_states_total",
        "Unfinished subscription workflows by step",
        RowCount("workflowstate", (Label("step", "step"),)),
    ),
    LAST_POST,
    CREATED,
    FILTERED_MEMBERS,
)

FAMILIES = {family.name: family for family in (*DATA_FAMILIES, UP, DURATION)}
FAMILY_POSITIONS = {name: index for index, name in enumerate(FAMILIES, start=1)}


def position(metric: Column) -> Column:
    """Return a metric's 1-based position in scrape order. Unknown metrics all get ``len(FAMILIES) + 1``."""
    index = F.find_in_set(metric, F.lit(",".join(FAMILIES)))
    return F.coalesce(F.nullif(index, F.lit(0)), F.lit(len(FAMILIES) + 1))


def first_family_for_table(table: str) -> MetricFamily:
    """Return the first family in scrape order that reads the given source table."""
    return next(family for family in DATA_FAMILIES if table in family.reads)
