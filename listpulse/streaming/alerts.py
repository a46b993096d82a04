"""Incrementally update the alerts table from the stream of received samples."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.functions.times import HOUR, add_days, floor_time
from listpulse.operators.alerts import (
    ALERT_SCHEMA,
    DEFAULT_THRESHOLDS,
    Thresholds,
    evaluate,
    matches_any_rule,
)
from listpulse.operators.families import UP
from listpulse.operators.history import SCRAPE_KEY, is_unlabelled, get_scrape_status
from listpulse.operators.skew import spread_join
from listpulse.sinks.tables import AppendOnlyTable, ParquetTable
from listpulse.sources.schemas import RECEIVED_SAMPLES_SCHEMA
from listpulse.streaming.job import StreamJob
from listpulse.workspace import materialize_with_metrics


class AlertStream(StreamJob):
    """Evaluates the six alert rules and retracts alerts that later samples invalidate.

    A sample can change the alerts of its own scrape and of the next ``lookback`` successful scrapes, which
    in turn depend on the ``lookback`` successful scrapes before them. Only that range is re-evaluated, so the
    cost of a batch doesn't grow with the history. The range is derived from an append-only log of scrape
    statuses, of which a batch reads only its own day partitions. Other days are summarized in the ``edges``
    table, which holds each site's first and last ``lookback`` successful scrapes per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, output)
        self._thresholds = thresholds
        self._samples = AppendOnlyTable(
            spark,
            f"{output}/samples",
            f"{RECEIVED_SAMPLES_SCHEMA}, hour timestamp_ntz",
            "hour",
        )
        self._statuses = AppendOnlyTable(
            spark, f"{output}/statuses", f"{RECEIVED_SAMPLES_SCHEMA}, day date", "day"
        )
        self._edges = ParquetTable(
            spark,
            f"{output}/edges",
            "site string, snapshot_ts timestamp_ntz, day date",
            "day",
        )
        self._alerts = ParquetTable(
            spark, f"{output}/alerts", f"{ALERT_SCHEMA}, hour timestamp_ntz", "hour"
        )
        self._hour = floor_time(F.col("snapshot_ts"), HOUR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.filter(matches_any_rule()).withColumns(
            {"hour": self._hour, "day": _snapshot_date()}
        )
        days = {hour.date() for hour in self._samples.add(incoming_df)}
        if not days:
            return
        self._statuses.add(incoming_df.filter(is_unlabelled(UP.name)))
        successful_df = (
            get_scrape_status(self._statuses.read(days))
            .filter(F.col("value") == 1)
            .select(*SCRAPE_KEY, _snapshot_date().alias("day"))
        )
        self._edges.replace_partitions(
            _edges(successful_df, self._thresholds.lookback), days
        )

        scope_df, read_hours, affected_hours = self._scope(
            incoming_df.select(SCRAPE_KEY), successful_df, since=add_days(min(days), -1)
        )
        affected_df = scope_df.filter("affected")
        samples_df = spread_join(
            self._samples.read(read_hours), scope_df, SCRAPE_KEY, "left_semi"
        )
        new_alerts_df = spread_join(
            evaluate(samples_df, self._thresholds), affected_df, SCRAPE_KEY, "left_semi"
        )

        self._alerts.recover()
        unchanged_alerts_df = spread_join(
            self._alerts.read(affected_hours), affected_df, SCRAPE_KEY, "left_anti"
        )
        self._alerts.rewrite_partitions(
            unchanged_alerts_df.unionByName(
                new_alerts_df.withColumn("hour", self._hour)
            ),
            affected_hours,
        )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("hour")

    def _scope(
        self, updated_df: DataFrame, successful_df: DataFrame, since: date
    ) -> tuple[DataFrame, list[datetime], list[datetime]]:
        """Return the scrapes to evaluate, their hour partitions, and the hour partitions of the ``affected`` ones.

        Edges before ``since`` are used only for sites where an affected successful scrape has an incomplete lookback.
        """
        lookback = self._thresholds.lookback
        edges_df = self._edges.read()
        is_recent = F.col("day") >= F.lit(since.isoformat()).cast("date")
        is_lookback_incomplete = (
            F.col("affected") & F.isnotnull("good") & (F.col("good_so_far") <= lookback)
        )

        def materialize_scope(known_edges_df: DataFrame) -> tuple[DataFrame, dict]:
            return materialize_with_metrics(
                _find_scrapes_to_reevaluate(
                    updated_df, successful_df.unionByName(known_edges_df), lookback
                ),
                "alert-scope",
                read_hours=F.collect_set(self._hour),
                affected_hours=F.collect_set(F.when(F.col("affected"), self._hour)),
                cut_short=F.bool_or(is_lookback_incomplete),
            )

        scope_df, metrics = materialize_scope(edges_df.filter(is_recent))
        if metrics["cut_short"]:
            older_edges_df = edges_df.filter(~is_recent).join(
                scope_df.filter(is_lookback_incomplete), "site", "left_semi"
            )
            if not older_edges_df.isEmpty():
                scope_df, metrics = materialize_scope(
                    edges_df.filter(is_recent).unionByName(older_edges_df)
                )
        return scope_df, metrics["read_hours"], metrics["affected_hours"]


def _snapshot_date() -> Column:
    return F.col("snapshot_ts").cast("date")


def _edges(successful_df: DataFrame, count: int) -> DataFrame:
    site_day_window = Window.partitionBy("site", "day")
    ranks = [
        F.row_number().over(site_day_window.orderBy(order("snapshot_ts")))
        for order in (F.asc, F.desc)
    ]
    return successful_df.withColumn("rank", F.least(*ranks)).filter(
        F.col("rank") <= count
    )


def _find_scrapes_to_reevaluate(
    updated_df: DataFrame, successful_df: DataFrame, lookback: int
) -> DataFrame:
    """Return the scrapes whose alerts may have changed (``affected``) and the scrapes they depend on."""
    asc_window = Window.partitionBy("site").orderBy("snapshot_ts")
    desc_window = Window.partitionBy("site").orderBy(F.desc("snapshot_ts"))
    success_count = F.col("good_so_far")
    successes_since_update = success_count - F.max(
        F.when(F.col("touched"), success_count)
    ).over(asc_window)
    successes_until_affected = (
        F.min(F.when(F.col("affected"), success_count)).over(desc_window)
        - success_count
    )
    return (
        union_all(
            [
                successful_df.select(*SCRAPE_KEY, F.lit(1).alias("good")),
                updated_df.withColumn("touched", F.lit(True)),
            ]
        )
        .groupBy(SCRAPE_KEY)
        .agg(F.max("good").alias("good"), F.max("touched").alias("touched"))
        .withColumn("good_so_far", F.count("good").over(asc_window))
        .withColumn("affected", successes_since_update <= lookback)
        .withColumn("needed", successes_until_affected <= lookback)
        .filter("needed")
        .select(*SCRAPE_KEY, "affected", "good", "good_so_far")
    )
