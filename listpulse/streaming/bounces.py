"""Incrementally maintain bounce counts and bursts from the bounce event stream."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.functions.times import HOUR, floor_time, timestamp_ntz_literal
from listpulse.operators.bounces import (
    BOUNCE_KEY,
    BURST_GAP,
    MIN_BURST_SIZE,
    merge_runs,
    summarise_large_runs,
    to_singleton_runs,
    count_by_sliding_window,
)
from listpulse.sinks.tables import AppendOnlyTable, ParquetTable
from listpulse.streaming.job import StreamJob
from listpulse.workspace import materialize

_WINDOWS_SCHEMA = (
    "window_start timestamp_ntz, list_id string, bounces bigint, unprocessed bigint"
)
_EVENTS_SCHEMA = "list_id string, email string, bounced_at timestamp_ntz"
_SESSION_SCHEMA = (
    "recipient_domain string, started_at timestamp_ntz, ended_at timestamp_ntz"
)


class BounceWindows(StreamJob):
    """Counts bounces per list in sliding windows and upserts the windows affected by each batch.

    Every late bounce must be counted, so no watermark could close a window and Spark's state store would
    grow without bound. The table holds the state instead, and a batch rewrites only the affected hourly
    partitions. Each window records the id of the last batch applied to it, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, output)
        self._length, self._slide = length, slide
        self._table = ParquetTable(
            spark,
            f"{output}/windows",
            f"{_WINDOWS_SCHEMA}, last_batch bigint, hour timestamp_ntz",
            "hour",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = count_by_sliding_window(batch, self._length, self._slide)
        metadata_columns = {
            "last_batch": F.lit(batch_id).cast("long"),
            "hour": floor_time(F.col("window_start"), HOUR),
        }
        self._table.merge(counts.withColumns(metadata_columns), _merge_window_counts)

    def result(self) -> DataFrame:
        return self._table.read().drop("last_batch", "hour")


class BounceBursts(StreamJob):
    """Detects bursts of bounces per recipient domain and replaces bursts that grow or merge.

    Every run of bounces, however small, is stored as a summary partitioned by end date, and new bounces are
    merged into those summaries. The cost of a batch therefore does not depend on how long a burst lasts.
    Raw events are stored only for deduplication, and a batch reads only the date partitions it has events in.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_gap: timedelta = BURST_GAP,
        min_size: int = MIN_BURST_SIZE,
    ):
        super().__init__(spark, output)
        self._max_gap, self._min_size = max_gap, min_size
        self._events = AppendOnlyTable(
            spark,
            f"{output}/events",
            f"{_EVENTS_SCHEMA}, batch bigint, day date",
            "day",
        )
        self._runs = ParquetTable(
            spark,
            f"{output}/runs",
            f"{_SESSION_SCHEMA}, list_id string, bounces bigint, day date",
            "day",
        )
        self._bursts = ParquetTable(
            spark,
            f"{output}/bursts",
            f"{_SESSION_SCHEMA}, bounces bigint, lists bigint, day date",
            "day",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = batch.agg(F.min("bounced_at"), F.max("bounced_at")).first()
        if min_ts is None or self._runs.is_at(batch_id):
            return
        metadata_columns = {
            "batch": F.lit(batch_id).cast("long"),
            "day": _to_date(F.col("bounced_at")),
        }
        batch_days = self._events.add(
            batch.filter(F.isnotnull("bounced_at")).withColumns(metadata_columns)
        )
        is_prior_event = (F.col("batch") < batch_id) & F.col("bounced_at").between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        new_events = batch.select(BOUNCE_KEY).subtract(
            self._events.read(batch_days).filter(is_prior_event).select(BOUNCE_KEY)
        )

        affected_days = batch_days | self._days_of_nearby_runs(batch_days)
        merged_runs = merge_runs(
            self._runs.read(affected_days)
            .drop("day")
            .unionByName(to_singleton_runs(new_events)),
            self._max_gap,
        )
        runs = materialize(merged_runs, "runs")
        end_day = _to_date(F.col("ended_at"))
        # Write the runs last: until they are replaced, a replay starts from the same summaries.
        self._bursts.replace_partitions(
            summarise_large_runs(runs, self._min_size).withColumn("day", end_day),
            affected_days,
        )
        self._runs.rewrite_partitions(
            runs.withColumn("day", end_day), affected_days, version=batch_id
        )

    def result(self) -> DataFrame:
        return self._bursts.read().drop("day")

    def _days_of_nearby_runs(self, batch_days: set[date]) -> set[date]:
        """Return the end dates of the runs that a bounce on any of ``batch_days`` could be merged into."""
        gap = F.lit(self._max_gap)
        days = F.lit(sorted(map(str, batch_days))).cast("array<date>")
        date_bounds = _to_date(F.col("started_at") - gap), _to_date(
            F.col("ended_at") + gap
        )
        partition_filter = F.col("day") >= _to_date(
            F.array_min(days).cast("timestamp_ntz") - gap
        )
        nearby_runs = self._runs.read().filter(
            partition_filter & F.exists(days, lambda day: day.between(*date_bounds))
        )
        return {row.day for row in nearby_runs.select("day").distinct().collect()}


def _merge_window_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add a batch's counts to the stored windows that don't include that batch yet."""

    def stored_value(column: str) -> Column:
        return F.max(F.when(F.col("stored"), F.col(column)))

    is_replay = stored_value("last_batch") == F.max("last_batch")
    totals = [
        F.when(is_replay, stored_value(name)).otherwise(F.sum(name)).alias(name)
        for name in ("bounces", "unprocessed")
    ]
    return (
        union_all([stored.withColumn("stored", F.lit(True)), incoming])
        .groupBy("hour", "window_start", "list_id")
        .agg(*totals, F.max("last_batch").alias("last_batch"))
    )


def _to_date(timestamp: Column) -> Column:
    return timestamp.cast("date")
