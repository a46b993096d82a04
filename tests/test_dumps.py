"""Tests for validating, ingesting and alerting on raw exports. All lines are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from listpulse.frames import create_literal_df
from listpulse.jobs import dumps
from listpulse.jobs.history import SnapshotHistory
from listpulse.sources.dumps import parse_lines
from listpulse.sources.filter_setting import InvalidSetting
from listpulse.sources.schemas import DUMP_LINES_SCHEMA
from tests.compare import assert_rows_equal, collect_sorted_rows

DAYS = [datetime(2024, 1, day) for day in range(1, 6)]


def expiry(value):
    return "pended", json.dumps({"id": 1, "expiration_date": value})


LINES_BY_STATUS = {
    "unknown_table": [("Ban", '{"id": 1, "list_id": null}'), ("", None)],
    "malformed": [
        ("ban", text)
        for text in [
            None,
            "",
            "null",
            "7",
            '[{"id": 1, "list_id": "a"}]',
            '{"id": 1, "list_id": "a"',
            '{"id": 1, "list_id": "a",}',
            '{"id": 1, "list_id": "a"} x',
            '{"id": 1, "list_id": "a"}]}',
            '{"id": 1, "list_id": "a"}, {"seal": true}]}',
            '{"id": 1, "list_id": "a"}], "items": [{"id": 1, "list_id": "a"}',
            '{"id": 1, "list_id": "a"}{"id": 2, "list_id": "a"}',
            "{'id': 1, 'list_id': 'a'}",
            '{"id": 1, "list_id": "a", null : 1}',
            '{"id": 1, "list_id": "null}',
            '{"id": 1, "list_id": nullnull}',
            '{"id": 1, "list_id": "a\\',
            '{"id": 01, "list_id": "a"}',
            '{"id": 1, "list_id": "a\\q}',
            '{"id": 1, "list_id": "a\nb"}',
            '{"id": 1, "list_id": "a", "other": NaN}',
            '{"id": 1, "list_id": "a", "other": [1,]}',
        ]
    ],
    "missing_column": [
        ("ban", "{}"),
        ("ban", '{"id": "1"}'),
        ("ban", '{"id": 1, "LIST_ID": "a"}'),
    ],
    "wrong_type": [
        *[
            ("user", f'{{"id": {value}}}')
            for value in ['"1"', '"null"', "1.0", "1e2", "true", "[1]", "{}", 2**63]
        ],
        ("user", '{"id": {"a": 1, "a": 2}}'),
        ("ban", '{"id": 1, "list_id": 5}'),
        ("bounceevent", '{"id": 1, "list_id": "a", "processed": 1}'),
        ("_request", f'{{"id": 1, "mailing_list_id": 1, "request_type": {2**31}}}'),
        *map(
            expiry,
            [
                0,
                "2024-01-04",
                "2024-01-04 03:00:00",
                "2024-01-04T03:00:00Z",
                "2024-01-04T03:00:00\n",
            ],
        ),
        *map(
            expiry,
            [
                "2024-02-30T03:00:00",
                "2024-01-04T24:00:00",
                "2024-01-04T03:00:00.1234567",
            ],
        ),
    ],
    "valid": [
        ("ban", ' {"list_id": null, "id": null}\n'),
        ("user", f'{{"id": {-(2**63)}, "role": "of another table"}}'),
        ("user", '{"id": 1, "email": {"a": 1, "a": 2}, "seal": "x"}'),
        ("user", '{"id": "first", "id": 2}'),
        expiry("2024-03-10T02:30:00.5"),
    ],
}


def test_parse_lines_assigns_first_matching_status(spark):
    expected = {
        line: status for status, lines in LINES_BY_STATUS.items() for line in lines
    }
    parsed_df = parse_lines(
        create_literal_df(
            spark, [(DAYS[0], *line) for line in expected], DUMP_LINES_SCHEMA
        )
    )
    assert {
        (row.source_table, row.json_text): row.status for row in parsed_df.collect()
    } == expected


def test_reingesting_an_export_overwrites_it_in_every_table(spark, output):
    ban_line = ("ban", '{"id": 1, "list_id": "a\\n"}')
    user_line = ("user", '{"id": 2}')
    initial_rows = [
        (day, *line) for day in DAYS[:2] for line in (ban_line, ban_line, ("user", "{"))
    ]
    dumps.ingest(create_literal_df(spark, initial_rows, DUMP_LINES_SCHEMA), output)
    dumps.ingest(
        create_literal_df(spark, [(DAYS[1], *user_line)], DUMP_LINES_SCHEMA), output
    )

    tables = dumps.get_ingested_tables(spark, output)
    assert_rows_equal(tables["ban"].read(), [(DAYS[0], 1, "a\n")])
    assert_rows_equal(tables["user"].read(), [(DAYS[1], 2)])
    assert_rows_equal(
        tables["quarantine"].read(), [(DAYS[0], "user", "{", "malformed", 1)]
    )


def test_monitor_is_incremental_and_idempotent(spark, output):
    def create_exports_df(*days):
        lines = [
            (DAYS[day], "workflowstate", f'{{"id": {row_id}, "step": "a"}}')
            for day in days
            for row_id in range(day + 1)
        ]
        return create_literal_df(
            spark, [*lines, (DAYS[4], "domain", "{")], DUMP_LINES_SCHEMA
        )

    down_alert = (DAYS[4], "collection_down", "", 0.0)
    growth_alert = (DAYS[2], "workflows_growing", 'step="a"', 3.0)
    assert_rows_equal(
        dumps.monitor(create_exports_df(0, 1), None, output), [down_alert]
    )
    assert_rows_equal(
        dumps.monitor(create_exports_df(2), None, output), [down_alert, growth_alert]
    )
    history_rows = collect_sorted_rows(SnapshotHistory(spark, output).read())
    assert_rows_equal(
        dumps.monitor(create_exports_df(0, 1, 2), None, output),
        [down_alert, growth_alert],
    )
    assert_rows_equal(SnapshotHistory(spark, output).read(), history_rows)


def test_monitor_rejects_invalid_setting_before_writing(spark, output):
    with pytest.raises(InvalidSetting):
        dumps.monitor(create_literal_df(spark, [], DUMP_LINES_SCHEMA), "[]", output)
    assert not Path(output).exists()
