"""Incrementally update the metric history from a stream of database export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.jobs.history import SnapshotHistory
from listpulse.operators.families import UP
from listpulse.operators.filters import FilterSet
from listpulse.operators.snapshot import parsed_snapshots, scraped_families
from listpulse.sinks.tables import AppendOnlyTable
from listpulse.sources.dumps import PARSED_LINES_SCHEMA, parse_lines
from listpulse.streaming.job import StreamJob
from listpulse.workspace import materialize_with_metrics

_LINE_KEY_COLUMNS = ["extract_ts", "line_key"]


class SnapshotStream(StreamJob):
    """Replaces an export's snapshot whenever lines for it arrive.

    Running counts are not sufficient: one late line can make a whole export unreadable, and subscribers
    are counted across tables. Instead, each line is parsed once, on first arrival, and stored as a typed
    row. A batch then recomputes only the metric families that depend on its source tables, and only for
    the affected exports. An invalid filter setting raises before anything is read.
    """

    def __init__(
        self, spark: SparkSession, output: str, filter_setting: str | None = None
    ):
        super().__init__(spark, output)
        self._filters = FilterSet.parse(filter_setting)
        self._rows = AppendOnlyTable(
            spark,
            f"{output}/rows",
            f"{PARSED_LINES_SCHEMA}, line_key binary",
            "extract_ts",
        )
        self._history = SnapshotHistory(spark, output)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        export_timestamps, source_tables = batch.agg(
            F.collect_set("extract_ts"), F.collect_set("source_table")
        ).first()
        if not export_timestamps:
            return
        line_key = F.unhex(
            F.sha2(F.to_json(F.array("source_table", "json_text")), 256)
        ).substr(1, 16)
        self._rows.recover()
        new_lines = batch.withColumn("line_key", line_key).join(
            self._rows.read(export_timestamps), _LINE_KEY_COLUMNS, "left_anti"
        )
        self._rows.add(parse_lines(new_lines).withColumn("line_key", line_key))

        previous_snapshots, stored_counts = materialize_with_metrics(
            self._history.read(export_timestamps),
            "snapshots",
            exports=F.count_if(F.col("metric") == UP.name),
        )
        families = scraped_families(self._filters)
        if stored_counts["exports"] == len(export_timestamps):
            families = [
                family for family in families if family.reads.keys() & source_tables
            ]
        self._history.store(
            parsed_snapshots(
                self._rows.read(export_timestamps),
                self._filters,
                families,
                previous_snapshots,
            )
        )

    def result(self) -> DataFrame:
        return self._history.read()
