"""Build typed tables, metric history and alerts from raw database exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.jobs.history import SnapshotHistory
from listpulse.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    evaluate_snapshots,
)
from listpulse.operators.filters import FilterSet
from listpulse.operators.snapshot import dump_snapshots
from listpulse.sinks.tables import ParquetTable, publish
from listpulse.sources.dumps import VALID, parse_lines
from listpulse.sources.schemas import DUMP_LINES_SCHEMA, SOURCE_TABLES, table_schema
from listpulse.workspace import cleaning_up, run_in_parallel, materialize_with_metrics

QUARANTINE_TABLE = "quarantine"


def get_ingested_tables(spark: SparkSession, output: str) -> dict[str, ParquetTable]:
    """Return the target tables of :func:`ingest`: one per source table, plus ``quarantine``."""
    schemas = {
        name: f"extract_ts timestamp_ntz, {table_schema(name)}"
        for name in SOURCE_TABLES
    }
    schemas[QUARANTINE_TABLE] = f"{DUMP_LINES_SCHEMA}, status string, deliveries bigint"
    return {
        name: ParquetTable(spark, f"{output}/{name}", schema, "extract_ts")
        for name, schema in schemas.items()
    }


def ingest(lines: DataFrame, output: str) -> DataFrame:
    """Load deduplicated valid lines into their typed tables and quarantine the rest.

    Reloading an export overwrites its partition in every table, including tables it no longer has
    lines for. Other exports are unaffected. Returns the counts of distinct ``lines`` and of
    ``deliveries`` per export, source table and status.
    """
    spark = lines.sparkSession
    target_table = F.when(F.col("status") == VALID, F.col("source_table")).otherwise(
        QUARANTINE_TABLE
    )
    rejected_text = F.when(F.col("status") != VALID, F.col("json_text"))
    routed_df = parse_lines(lines).withColumns(
        {"target": target_table, "json_text": rejected_text}
    )
    parsed_df, metrics = materialize_with_metrics(
        routed_df, "parsed-dump", "target", exports=F.collect_set("extract_ts")
    )

    tables = get_ingested_tables(spark, output)

    def load_table(name: str) -> None:
        tables[name].replace_partitions(
            parsed_df.filter(F.col("target") == name), metrics["exports"]
        )

    run_in_parallel(spark, load_table, tables)
    return parsed_df.groupBy("extract_ts", "source_table", "status").agg(
        F.count("*").alias("lines"), F.sum("deliveries").alias("deliveries")
    )


@cleaning_up()
def backfill(lines: DataFrame, filter_setting: str | None, output: str) -> DataFrame:
    """Store one snapshot per export in ``<output>/history`` and return the stored history.

    An invalid filter setting raises before any data is read.
    """
    filters = FilterSet.parse(filter_setting)
    history = SnapshotHistory(lines.sparkSession, output)
    history.store(dump_snapshots(lines, filters))
    return history.read()


def monitor(
    lines: DataFrame,
    filter_setting: str | None,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run :func:`backfill`, rebuild ``<output>/alerts`` from the stored history and return the alerts.

    Alerts are evaluated over the full history, so a daily run only needs the new export as input.
    """
    history_df = backfill(lines, filter_setting, output)
    return publish(evaluate_snapshots(history_df, thresholds), f"{output}/alerts")
