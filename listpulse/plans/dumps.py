"""Queries on the raw daily exports in ``dump_line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpulse.jobs import dumps
from listpulse.operators import churn
from listpulse.sources.warehouse import Warehouse
from listpulse.workspace import new_scratch_path


def dump_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports into typed tables, quarantine invalid lines, and return line counts by status."""
    return dumps.ingest(
        Warehouse(spark, data_dir).table("dump_line"),
        output or new_scratch_path(spark, "ingest"),
    )


def snapshot_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the metric history from all exports, recording an unreadable export as a failed scrape."""
    warehouse = Warehouse(spark, data_dir)
    filter_config = warehouse.filter_setting()
    return dumps.backfill(
        warehouse.table("dump_line"),
        filter_config,
        output or new_scratch_path(spark, "backfill"),
    )


def dump_to_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end monitoring pipeline: read the exports, store the metric history and evaluate alerts."""
    warehouse = Warehouse(spark, data_dir)
    filter_config = warehouse.filter_setting()
    return dumps.monitor(
        warehouse.table("dump_line"),
        filter_config,
        output or new_scratch_path(spark, "monitor"),
    )


def membership_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who joined, left and stayed on each list between consecutive valid exports."""
    return churn.membership_churn(Warehouse(spark, data_dir).table("dump_line"))
