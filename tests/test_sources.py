"""Tests that source readers return every row unchanged and report missing tables and columns."""

import json
import logging
import os
import re
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from listpulse.sources.database import SourceError
from listpulse.sources.files import FORMATS, export_database, open_file_database
from listpulse.sources.filter_setting import (
    InvalidSetting,
    judge_setting,
    parse_setting,
)
from listpulse.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.warehouses import AS_OF, write_warehouse


def make_file_database(spark, tmp_path, file_format, table, *contents, **options):
    (tmp_path / table).mkdir()
    for i, content in enumerate(contents):
        (tmp_path / table / f"{i}.{file_format}").write_bytes(content.encode())
    return open_file_database(spark, str(tmp_path), file_format, **options)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_control_characters_round_trip_through_text_formats(
    spark, tmp_path, output, file_format
):
    chars = ['"', "\\", ",", "\n", "\r", " ", "\t", "\0", "#", "\ufeff", "\u2028", "a"]
    steps = [
        *chars,
        *(first + second for first in chars for second in chars),
        '"""',
        "\\N",
        "x" * 100_000,
    ]
    source = Warehouse(
        spark, write_warehouse(tmp_path, {"workflowstate": list(enumerate(steps))})
    ).database()
    export_database(source, output, file_format)
    assert collect_sorted_rows(
        open_file_database(spark, output, file_format).table("workflowstate")
    ) == list(enumerate(steps))


@pytest.mark.parametrize(
    ("file_format", "content", "options"),
    [
        ("csv", 'note,step,id\nx,,1\ny,"",2\n', {}),
        ("csv", 'note,step,id\r\nx,,1\r\ny,"",2\r\n', {"line_end": "\r\n"}),
        ("json", '{"note": 5, "step": null, "id": 1}\n\n{"id": 2, "step": ""}\n', {}),
    ],
)
def test_columns_are_resolved_by_name(spark, tmp_path, file_format, content, options):
    database = make_file_database(
        spark, tmp_path, file_format, "workflowstate", content, **options
    )
    assert collect_sorted_rows(database.table("workflowstate")) == [(1, None), (2, "")]


@pytest.mark.parametrize(
    ("file_format", "content"),
    [("csv", "id,stage\n1,a\n"), ("json", '{"id": 1, "stage": "a"}')],
)
def test_error_lists_missing_tables_and_columns(spark, tmp_path, file_format, content):
    with pytest.raises(
        SourceError,
        match=r"(?s)'_request' cannot be opened.*'workflowstate' lacks column step",
    ):
        make_file_database(
            spark, tmp_path, file_format, "workflowstate", content
        ).tables()


@pytest.mark.parametrize("file_format", FORMATS)
def test_empty_table_directory_raises_source_error(spark, tmp_path, file_format):
    with pytest.raises(SourceError, match="'ban'"):
        make_file_database(spark, tmp_path, file_format, "ban").table("ban")


# Synthetic malformed records.
@pytest.mark.parametrize(
    ("file_format", "contents"),
    [
        ("csv", ["id,step\n1,a\none,b\n"]),
        ("csv", ["id,step\n1,a\n", "id,stage\n2,b\n"]),
        ("json", ['{"id": 1, "step": "a"}\n{"id": 2}']),
        ("json", ['{"id": 1, "step": "a"}\n{"id": "2", "step": "b"}']),
        ("json", ['{"id": 1, "step": "a"}\n{"id": 2, "st']),
    ],
)
def test_malformed_records_fail_the_read(spark, tmp_path, file_format, contents):
    with pytest.raises(Exception, match="workflowstate"):
        make_file_database(
            spark, tmp_path, file_format, "workflowstate", *contents
        ).table("workflowstate").collect()


@pytest.mark.parametrize("lacking", [[], ["id", "emergency", "created_at"]])
def test_missing_columns_of_any_type_are_distinguished_from_nulls_and_constants(
    spark, tmp_path, lacking
):
    full_table = pa.table(
        {
            "id": [-2147483647],
            "list_id": ["a"],
            "emergency": [True],
            "created_at": [AS_OF],
        }
    )
    parts = [
        full_table,
        *(
            pa.Table.from_pylist([row], full_table.schema)
            for row in ({}, {"emergency": False})
        ),
    ]
    (tmp_path / "lists.parquet").mkdir()
    for i, part in enumerate([*parts, full_table.drop_columns(lacking)]):
        pq.write_table(part, tmp_path / "lists.parquet" / f"part-{i}.parquet")
    columns = Warehouse(spark, str(tmp_path)).table("lists").columns
    assert columns == full_table.drop_columns(lacking).column_names


@pytest.mark.parametrize(
    ("role", "problem"),
    [(1.9, "column role as double"), (2**32 + 1, "role .* beyond int")],
)
def test_lossy_casts_are_rejected(spark, configure, output, role, problem):
    configure({"spark.sql.ansi.enabled": "false"})
    spark.range(1).select(F.lit(role).alias("role")).write.parquet(f"{output}/member")
    with pytest.raises(Exception, match=problem):
        open_file_database(spark, output, "parquet").table("member", ["role"]).collect()


def test_malformed_json_fails_row_count(spark, tmp_path):
    with pytest.raises(Exception, match="not a JSON object"):
        make_file_database(spark, tmp_path, "json", "domain", '{"id": 1}\n{"id"').table(
            "domain", []
        ).count()


def test_timezone_aware_timestamps_are_converted_to_utc(spark, output):
    tz_aware_col = F.expr("TIMESTAMP '2024-03-10 04:30:00.000001+02:00'").alias(
        "expiration_date"
    )
    spark.range(1).select(F.col("id").cast("int"), tz_aware_col).write.parquet(
        f"{output}/pended"
    )
    assert_rows_equal(
        open_file_database(spark, output, "parquet").table("pended"),
        [(0, datetime(2024, 3, 10, 2, 30, 0, 1))],
    )


@pytest.mark.parametrize(
    ("status", "settings"),
    [
        ("no_filters", [None, "", " \t\n", " {} "]),
        (
            "bad_json",
            [
                "{",
                "{'a': []}",
                '{"a": [],}',
                '{"a": []} x',
                '{"a": NaN}',
                "[" * 100_000,
            ],
        ),
        ("not_object", ["[]", "null", '"{}"', "9" * 5000]),
        (
            "bad_filter",
            [
                '{"a": "x"}',
                '{"a": [1]}',
                '{"a": [null]}',
                '{"a": [["x"]]}',
                '{"a": [], "a": null}',
            ],
        ),
        ("ok", ['{"a": []}', '{"a": 1, "a": ["x"]}']),
    ],
)
def test_setting_validation_status(status, settings):
    assert {judge_setting(setting)[0] for setting in settings} == {status}


def test_parse_setting():
    assert parse_setting('{"a": ["x", "x", "X"], "b": []}') == {
        "a": {"x", "X"},
        "b": set(),
    }
    with pytest.raises(InvalidSetting, match="readers"):
        parse_setting('{"readers": 5}')
