"""Tests that persistent tables overwrite only the requested partitions and recover from interrupted writes."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from listpulse.frames import create_literal_df
from listpulse.sinks.tables import AppendOnlyTable, ParquetTable, publish
from listpulse.sinks.text import write_text
from listpulse.workspace import (
    cleaning_up,
    run_in_parallel,
    materialize,
    get_shared_dir,
)
from tests.compare import assert_rows_equal
from tests.warehouses import EDGE_CASE_TIMESTAMPS

SCHEMA = "time timestamp_ntz, value int"
FIRST, SECOND, THIRD = (datetime(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark, output):
    return ParquetTable(spark, output, SCHEMA, "time")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


def test_unwritten_table_is_empty(table):
    assert table.read().isEmpty() and table.read([FIRST]).isEmpty()


def test_edge_case_timestamps_round_trip_as_partition_values(table, frame):
    rows = [(timestamp, i) for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS[1:])]
    table.replace_partitions(frame(*rows))
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read(EDGE_CASE_TIMESTAMPS[2:]), rows[1:])


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    table, frame
):
    table.replace_partitions(frame((FIRST, 1), (SECOND, 2), (SECOND, 3), (THIRD, 4)))
    table.replace_partitions(frame((SECOND, 5)), [SECOND, THIRD])
    assert_rows_equal(table.read(), [(FIRST, 1), (SECOND, 5)])


def test_overwrite_drops_old_partitions_despite_dynamic_overwrite_mode(
    table, frame, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(frame((FIRST, 1)))
    table.overwrite(frame((SECOND, 2)))
    assert_rows_equal(table.read(), [(SECOND, 2)])


def test_merge_recovers_partition_lost_by_interrupted_merge(table, frame, monkeypatch):
    def union_distinct(existing_df, incoming_df):
        return existing_df.union(incoming_df).distinct()

    def drop_partitions_and_fail(df, partitions):
        ParquetTable.replace_partitions(table, table.empty(), partitions)
        raise InterruptedError

    table.merge(frame((FIRST, 1)), union_distinct)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace_partitions", drop_partitions_and_fail)
        table.merge(frame((FIRST, 2)), union_distinct)
    assert table.read().isEmpty()

    table.merge(frame((FIRST, 2), (FIRST, 3)), union_distinct)
    assert_rows_equal(table.read(), [(FIRST, 1), (FIRST, 2), (FIRST, 3)])


def test_append_only_table_compacts_small_files(spark, output, frame):
    append_only_table = AppendOnlyTable(spark, output, SCHEMA, "time")
    append_only_table.max_files = 2
    for value in range(5):
        assert append_only_table.add(frame((FIRST, value))) == {FIRST}
    assert_rows_equal(append_only_table.read(), [(FIRST, value) for value in range(5)])
    assert len(list(Path(output).glob("time=*/part-*"))) <= 2


@pytest.mark.parametrize("write", [publish, write_text])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(create_literal_df(spark, [("a",)], "line string"), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(9), "x")
    assert urlparse(materialized_df.inputFiles()[0]).path.startswith(
        urlparse(get_shared_dir(spark)).path
    )


def test_cleanup_removes_only_data_materialized_in_its_scope(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(9), "x")
    with cleaning_up():
        with cleaning_up(keep_last=True):
            [first_df] = run_in_parallel(
                spark, lambda df: materialize(df, "x"), [outer_df]
            )
            last_df = materialize(first_df, "x")
        assert [exists(outer_df), exists(first_df), exists(last_df)] == [
            True,
            False,
            True,
        ]
    assert [exists(outer_df), exists(last_df)] == [True, False]


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
