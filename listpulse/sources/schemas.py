"""Table schemas for a list server's database and its monitoring data."""

from __future__ import annotations

# The source tables, with the columns that a scrape reads and their Spark types.
SOURCE_TABLES: dict[str, dict[str, str]] = {
    "domain": {"id": "bigint"},
    "mailinglist": {
        "id": "bigint",
        "list_id": "string",
        "mail_host": "string",
        "emergency": "boolean",
        "created_at": "timestamp_ntz",
        "last_post_at": "timestamp_ntz",
    },
    "member": {
        "id": "bigint",
        "list_id": "string",
        "role": "int",
        "address_id": "bigint",
        "bounce_score": "int",
    },
    "user": {"id": "bigint"},
    "_request": {"id": "bigint", "mailing_list_id": "bigint", "request_type": "int"},
    "bounceevent": {"id": "bigint", "list_id": "string", "processed": "boolean"},
    "ban": {"id": "bigint", "list_id": "string"},
    "headermatch": {"id": "bigint", "header": "string"},
    "contentfilter": {"id": "bigint"},
    "acceptablealias": {"id": "bigint"},
    "address": {"id": "bigint", "email": "string", "verified_on": "timestamp_ntz"},
    "pended": {"id": "bigint", "expiration_date": "timestamp_ntz"},
    "message": {"id": "bigint"},
    "workflowstate": {"id": "bigint", "step": "string"},
}

# The codes that the server stores in member.role, and their label values.
MEMBER, OWNER, MODERATOR, NONMEMBER = 1, 2, 3, 4
ROLES = {
    MEMBER: "member",
    OWNER: "owner",
    MODERATOR: "moderator",
    NONMEMBER: "nonmember",
}

# The codes that the server stores in _request.request_type, and their label values.
HELD_MESSAGE = 1
SUBSCRIPTION = 2
UNSUBSCRIPTION = 3
REQUEST_TYPES = {
    HELD_MESSAGE: "held_message",
    SUBSCRIPTION: "subscription",
    UNSUBSCRIPTION: "unsubscription",
}

# Samples received by the monitor from many sites. May include late arrivals, duplicates and corrections.
RECEIVED_SAMPLES_SCHEMA = (
    "site string, snapshot_ts timestamp_ntz, metric string, series string, "
    "value double, received_at timestamp_ntz"
)

# Raw database exports: one JSON object per exported row.
DUMP_LINES_SCHEMA = "extract_ts timestamp_ntz, source_table string, json_text string"

# Bounce events, including the recipient and timestamp columns that a scrape doesn't read.
BOUNCE_EVENTS_SCHEMA = "id bigint, list_id string, processed boolean, email string, bounced_at timestamp_ntz"


def table_schema(name: str) -> str:
    """Return the DDL schema of a source table."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SOURCE_TABLES[name].items()
    )
