"""Tests that compare gauges with hand-computed results on a tiny database."""

import json
from datetime import datetime

import pytest
from listpulse.functions.times import timestamp_ntz_literal
from listpulse.operators.families import DATA_FAMILIES
from listpulse.plans import gauges
from tests.compare import assert_rows_equal
from tests.warehouses import AS_OF, MICROSECOND, write_warehouse

NEW_YEAR = datetime(2024, 1, 1)
FILTERS = {
    "everyone": [],
    "subscribers": ["allow"],
    "unknown": ["zzz"],
    "nobody": ["dev", "news", "allow"],
}

# All test data is synthetic, including the email addresses.
TABLES = {
    "mailinglist": [
        (1, "dev", "a.test", False, NEW_YEAR, datetime(2024, 1, 15, 12, 0, 0, 250000)),
        (2, "news", "a.test", True, datetime(2024, 3, 10, 2, 30), None),
        (3, "allow", "b.test", None, None, None),
        (
            4,
            "idle",
            None,
            False,
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1970, 1, 1),
        ),
    ],
    "membership": [
        (1, "dev", 1, 1, 0),
        (2, "allow", 1, 1, 2),
        (3, "allow", 1, 2, None),
        (4, "dev", 1, 3, 1),
        (5, "dev", 1, 4, 0),
        (6, "news", 1, 5, 0),
        (7, "news", 1, 6, -1),
        (8, "news", 1, 7, 0),
        (9, "news", 1, 8, 0),
        (10, "dev", 2, 9, 5),
        (11, "dev", 3, 9, 0),
        (12, "dev", 4, 9, 0),
        (13, "dev", 9, 9, 0),
        (14, "dev", None, 9, 0),
        (15, "dev", 1, None, 3),
        (16, None, 1, 10, 0),
    ],
    "address": [
        (1, "p@a.test", NEW_YEAR),
        (2, "q@a.test", NEW_YEAR),
        (3, "r@a.test", None),
        (4, "root@localhost", NEW_YEAR),
        (5, "P@a.test", NEW_YEAR),
        (6, "p@a.test", NEW_YEAR),
        (7, "@x.", NEW_YEAR),
        (8, "n@b\nc.d", datetime(2099, 1, 1)),
        (9, "o@a.test", NEW_YEAR),
        (10, "z@a.test", NEW_YEAR),
    ],
    "moderation_request": [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 2),
        (4, 2, 3),
        (5, 2, 7),
        (6, 99, 1),
        (7, None, 1),
    ],
    "bounceevent": [
        (1, "dev", True),
        (2, "dev", False),
        (3, "dev", False),
        (4, "dev", None),
        (5, "news", None),
    ],
    "pended": [
        (1, AS_OF - MICROSECOND),
        (2, AS_OF),
        (3, AS_OF + MICROSECOND),
        (4, None),
    ],
    "workflowstate": [(1, "confirm"), (2, "confirm"), (3, None), (4, "None")],
    "list_rule": [
        *[
            ("ban", row_id, list_id)
            for row_id, list_id in enumerate([None, "news", "dev", ""])
        ],
        *[
            ("headermatch", row_id, "dev", header)
            for row_id, header in enumerate(["subject", "subject", "Subject", None])
        ],
        ("acceptablealias", 1),
    ],
    "counted_row": [
        (table, row_id)
        for table, row_count in [("domain", 3), ("user", 2), ("message", 4)]
        for row_id in range(row_count)
    ],
    "filter_setting": [("active", json.dumps(FILTERS))],
}

EXPECTED = {
    "domains_total": [(3,)],
    "lists_total": [("a.test", 2), ("b.test", 1), ("None", 1)],
    "members_total": [
        ("dev", "member", 4),
        *[
            ("dev", role, 1)
            for role in ("owner", "moderator", "nonmember", "9", "None")
        ],
        ("allow", "member", 2),
        ("news", "member", 4),
        ("None", "member", 1),
    ],
    "users_total": [(2,)],
    "pending_requests_total": [
        ("dev", "held_message", 2),
        ("dev", "subscription", 1),
        ("news", "unsubscription", 1),
        ("news", "7", 1),
    ],
    "bouncing_members_total": [("dev", 2), ("allow", 1)],
    "bounce_events_total": [
        ("dev", "true", 1),
        ("dev", "false", 3),
        ("news", "false", 1),
    ],
    "bans_total": [("site", 1), ("list", 3)],
    "header_matches_total": [("subject", 2), ("Subject", 1), ("None", 1)],
    "content_filters_total": [(0,)],
    "acceptable_aliases_total": [(1,)],
    "lists_emergency_total": [(1,)],
    "addresses_total": [(10,)],
    "addresses_verified_total": [(9,)],
    "pending_tokens_total": [(1,)],
    "pending_tokens_expired_total": [(2,)],
    "messages_total": [(4,)],
    "workflow_states_total": [("confirm", 2), ("None", 2)],
    "list_last_post_timestamp": [
        ("dev", 1705320000.25),
        ("news", 0.0),
        ("allow", 0.0),
        ("idle", 0.0),
    ],
    "list_created_timestamp": [
        ("dev", 1704067200.0),
        ("news", 1710037800.0),
        ("allow", 0.0),
        ("idle", -1.0),
    ],
    "filtered_members_total": [
        ("everyone", 6),
        ("subscribers", 4),
        ("unknown", 5),
        ("nobody", 0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", [family.name for family in DATA_FAMILIES])
def test_gauge(spark, tiny_dir, name):
    assert_rows_equal(getattr(gauges, name)(spark, tiny_dir), EXPECTED[name])
