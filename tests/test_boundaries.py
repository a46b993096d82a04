"""Boundary-case tests that compare reports with hand-computed results. All rows are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from listpulse.functions.times import DAY, EPOCH, MICROSECOND
from listpulse.plans.catalogue import QUERIES
from tests.compare import assert_rows_equal
from tests.warehouses import AS_OF, write_warehouse

MIDNIGHT = datetime(2024, 1, 15)
SECOND = timedelta(seconds=1)
STEPS = "workflow_states_total"
USERS = "users_total"
DURATION = "scrape_duration_seconds"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_warehouse(tmp_path, tables)
    )


def sample(snapshot_ts, metric, value, series="", site="a", delay=timedelta(0)):
    return site, snapshot_ts, metric, series, float(value), snapshot_ts + delay


def with_row_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def test_ninety_second_delay_is_not_late(run):
    deliveries = [
        ("p", 1, 90),
        ("q", 1, 90.000001),
        ("r", 1, 0),
        ("r", 1, 500),
        ("s", 1, 0),
        ("s", 2, 1),
    ]
    rows = [
        sample(MIDNIGHT, STEPS, value, series, delay=seconds * SECOND)
        for series, value, seconds in deliveries
    ]
    assert_rows_equal(
        run("sample_delivery_report", scrape_sample=rows), [("a", 6, 4, 2, 1, 1, 500.0)]
    )


def test_churn_skips_malformed_export(run):
    def make_dump_line(day, list_id, address_id, role=1):
        record = {
            "id": address_id,
            "list_id": list_id,
            "role": role,
            "address_id": address_id,
            "bounce_score": None,
        }
        return MIDNIGHT + day * DAY, "member", json.dumps(record)

    lines = [
        make_dump_line(0, "x", 1),
        make_dump_line(0, "x", 2),
        make_dump_line(0, "y", 1),
        make_dump_line(1, "x", 9),
        (MIDNIGHT + DAY, "member", "{"),
    ]
    lines += [
        make_dump_line(2, "x", 2),
        make_dump_line(2, "x", 3),
        make_dump_line(2, "x", 3),
        make_dump_line(2, "x", 1, role=2),
        make_dump_line(2, None, 4),
    ]
    latest_ts = MIDNIGHT + 2 * DAY
    expected = [
        (latest_ts, "x", MIDNIGHT, 1, 1, 1),
        (latest_ts, "y", MIDNIGHT, 0, 1, 0),
    ]
    assert_rows_equal(run("membership_churn", dump_line=lines), expected)


def test_spelling_variants_differ_only_by_ascii_case_and_surrounding_spaces(run):
    emails = [
        "a@x.test",
        " A@x.test",
        "a@x.test",
        "\ta@x.test",
        "é@x.test",
        "É@x.test",
        "b@x.test",
        "b@x.test",
    ]
    addresses = with_row_ids(*((email, AS_OF) for email in emails), ("B@x.test", None))
    memberships = with_row_ids(*((None, 1, address_id) for address_id in range(1, 10)))
    assert_rows_equal(
        run("address_spelling_variants", address=addresses, membership=memberships),
        [("a@x.test", 2, 3, 1)],
    )


def test_identity_clusters_link_addresses_by_user_id_and_plausible_email(run):
    address_rows = [
        ("a@x.test", None, 7),
        ("b@x.test", None, 7),
        ("B@x.test ", AS_OF, None),
        ("c@x", AS_OF, None),
    ]
    addresses = with_row_ids(
        *(
            (email, verified_on, None, user_id)
            for email, verified_on, user_id in [*address_rows, address_rows[-1]]
        )
    )
    assert_rows_equal(
        run(
            "subscriber_identity_clusters",
            address=addresses,
            membership=with_row_ids(("x", 1, 3), ("x", 1, 4)),
        ),
        [
            (1, 1, 3, True),
            (2, 1, 3, True),
            (3, 1, 3, True),
            (4, 4, 1, False),
            (5, 5, 1, False),
        ],
    )


def test_email_with_two_address_ids_is_exclusive_to_neither_list(run):
    addresses = with_row_ids(
        ("a@x.test", AS_OF), ("a@x.test", AS_OF), ("b@x.test", AS_OF)
    )
    memberships = with_row_ids(
        ("x", 1, 1), ("y", 1, 2), ("x", 1, 3), (None, 1, 3), ("y", 2, 3)
    )
    result = run(
        "list_exclusive_subscribers", address=addresses, membership=memberships
    )
    assert_rows_equal(result, [("x", 2, 1, 1), ("y", 1, 0, 2)])


def test_health_report_handles_duplicate_and_null_list_ids(run):
    result = run(
        "list_health_report",
        mailinglist=with_row_ids(("x", "h", True, None, AS_OF), ("x",), (None,)),
        membership=with_row_ids(
            ("x", 1, 1, 1),
            ("x", 1, 1, 0),
            ("x", 3, 2, 5),
            ("x", 4, 3, 5),
            (None, 1, 1, 1),
        ),
        moderation_request=with_row_ids((1, 1), (1, None), (3, 2)),
        bounceevent=with_row_ids(("x", None), ("x", True), (None, False)),
        list_rule=[("ban", 1, "x"), ("ban", 2, None), ("headermatch", 1, "x")],
    )
    expected = [
        (1, "x", True, AS_OF, 2, 1, 1, 0.5, 1, 1, 1, 1),
        (2, "x", False, None, 2, 1, 1, 0.5, 0, 0, 1, 1),
        (3, None, False, None, 0, 0, 0, None, 0, 1, 0, 0),
    ]
    assert_rows_equal(result, expected)


def test_staff_with_zero_bounce_score_is_reachable(run):
    result = run(
        "unmoderated_queues",
        mailinglist=with_row_ids(("fine",), ("stuck",), (None,), ("quiet",)),
        moderation_request=with_row_ids((1, 1), (2, 1), (2, 1), (3, 1), (4, 2)),
        address=with_row_ids(("a@x.test", AS_OF), ("b@x.test", None)),
        membership=with_row_ids(
            ("fine", 2, 1, 0),
            ("stuck", 2, 1, 1),
            ("stuck", 3, 2),
            ("stuck", 3, 9),
            (None, 2, 1),
        ),
    )
    assert_rows_equal(result, [(2, "stuck", 2, 3), (3, None, 1, 0)])


def test_list_idle_for_exactly_365_days_is_dormant(run):
    year_ago = AS_OF - 365 * DAY
    timestamp_pairs = [
        (None, year_ago),
        (None, year_ago + MICROSECOND),
        (year_ago - DAY, EPOCH),
        (None, None),
        (AS_OF, None),
    ]
    lists = with_row_ids(
        *(
            (list_id, "h", False, *timestamps)
            for list_id, timestamps in zip("pqrst", timestamp_pairs)
        )
    )
    assert_rows_equal(
        run(
            "dormant_lists",
            mailinglist=lists,
            membership=with_row_ids(("p", 1, 1), ("p", 1, 1), ("p", 2, 1)),
        ),
        [(1, "p", False, 365, 2), (3, "r", True, 366, 0), (4, "s", True, None, 0)],
    )


def test_ranking_requires_twenty_members_and_breaks_ties_by_size_then_id(run):
    counts_by_list = {
        "small": (19, 19),
        "b": (20, 2),
        "B": (20, 2),
        "c": (20, 2),
        "large": (40, 4),
    }
    memberships = [
        (list_id, 1, None, int(i < bouncing))
        for list_id, (size, bouncing) in counts_by_list.items()
        for i in range(size)
    ]
    lists = with_row_ids(
        *((list_id, None) for list_id in counts_by_list), ("large", "None")
    )
    assert_rows_equal(
        run(
            "top_bouncing_lists",
            mailinglist=lists,
            membership=with_row_ids(*memberships),
        ),
        [
            ("None", 1, "large", 40, 4, 0.1),
            ("None", 2, "B", 20, 2, 0.1),
            ("None", 3, "b", 20, 2, 0.1),
        ],
    )


def test_duplicate_memberships_are_counted_per_role_and_ignore_null_keys(run):
    rows = (
        [("x", 1, 1)] * 3
        + [("x", 1, 2)] * 2
        + [("x", 2, 1)]
        + [("x", 1, None)] * 2
        + [(None, 1, 1)] * 2
    )
    assert_rows_equal(
        run("repeated_memberships", membership=with_row_ids(*rows)),
        [("x", "member", 2, 3)],
    )


def test_exclusion_audit_reports_each_finding_type(run):
    result = run(
        "filter_exclusion_audit",
        filter_setting=[
            ("active", r'{"f": ["full", "empty", " FULL", "nowhere", "\ud800"]}')
        ],
        mailinglist=with_row_ids(("full",), ("empty",)),
        membership=with_row_ids(("full", 1, 1), ("empty", 2, 1)),
    )
    expected = [
        ("full", "effective", 1, None),
        ("empty", "empty_list", 0, None),
        (" FULL", "misspelled", 0, "full"),
        ("nowhere", "unknown_list", 0, None),
        (r"\ud800", "unknown_list", 0, None),
    ]
    assert_rows_equal(
        result.select("list_id", "finding", "members", "suggestion"), expected
    )


def test_lone_surrogate_matches_no_list_but_counts_as_an_exclusion(run):
    result = run(
        "filtered_members_by_setting",
        filter_setting=[("s", r'{"half": ["\ud800"], "none": []}')],
        address=with_row_ids(("a@x.test", AS_OF), ("b@x.test", AS_OF)),
        membership=with_row_ids(("x", 1, 1), (None, 1, 2)),
    )
    assert_rows_equal(result, [("s", "half", 1), ("s", "none", 2)])


def test_bounces_are_grouped_by_calendar_day_and_domain_after_last_at_sign(run):
    before_midnight = MIDNIGHT - MICROSECOND
    rows = [
        ("x", None, "a@b@X.test", before_midnight),
        ("y", True, "a@x.test", before_midnight),
        (None, False, "a@x.test", before_midnight),
    ]
    result = run(
        "bounces_by_recipient_domain",
        bounceevent=with_row_ids(
            *rows,
            ("x", True, None, before_midnight),
            ("x", True, "no", MIDNIGHT),
            ("x", True, "a@x.test")
        ),
    )
    expected = [
        (date(2024, 1, 14), "x.test", 3, 2, 2, 2, 0.75),
        (date(2024, 1, 14), "", 1, 0, 0, 1, 0.25),
        (date(2024, 1, 15), "", 1, 0, 1, 1, 1.0),
    ]
    assert_rows_equal(result, expected)


def test_workflow_with_token_expiring_exactly_at_as_of_is_stuck(run):
    future_ts = AS_OF + MICROSECOND
    result = run(
        "stuck_workflows",
        pended=with_row_ids(
            (AS_OF, "now"),
            (EPOCH, "renewed"),
            (future_ts, "renewed"),
            (None, "open"),
            (future_ts, None),
        ),
        workflowstate=with_row_ids(
            ("s", "now"),
            ("s", "renewed"),
            ("s", "open"),
            (None, None),
            ("None", "lost"),
        ),
    )
    expected = [
        ("s", "expired", 1, AS_OF),
        ("s", "pending", 1, future_ts),
        ("s", "no_expiry", 1, None),
    ]
    assert_rows_equal(result, [*expected, ("None", "missing", 2, None)])


def test_token_expiring_at_midnight_is_not_rounded_up_to_next_day(run):
    tokens = with_row_ids(
        (MIDNIGHT - MICROSECOND,), (MIDNIGHT,), (MIDNIGHT + MICROSECOND,), (None,)
    )
    assert_rows_equal(
        run("token_expiry_timeline", pended=tokens),
        [(MIDNIGHT, 2, 2, 1), (MIDNIGHT + DAY, 1, 3, 0)],
    )


def test_orphan_audit_counts_null_dangling_matched_and_ambiguous_references(run):
    result = run(
        "orphan_reference_audit",
        mailinglist=with_row_ids(("once",), ("twice",), ("twice",), (None,)),
        membership=with_row_ids(
            ("once", 1, 1), ("twice", 1, 1), ("", 1, 5), ("", 1, 6), (None, 1, None)
        ),
        address=with_row_ids(("a@x.test", None, None, 3)),
        counted_row=[("message", 3)],
    )
    unused_foreign_keys = [
        "bounceevent.list_id",
        "list_rule.list_id",
        "moderation_request.mailing_list_id",
        "workflowstate.token",
    ]
    expected = [
        ("membership.list_id", 5, 1, 2, 1, 1, 1),
        ("membership.address_id", 5, 1, 2, 2, 0, 2),
        ("address.user_id", 1, 0, 1, 0, 0, 1),
    ]
    assert_rows_equal(
        result, expected + [(name, 0, 0, 0, 0, 0, 0) for name in unused_foreign_keys]
    )
