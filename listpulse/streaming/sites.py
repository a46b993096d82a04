"""Incrementally maintain each site's latest gauges and scrape gaps from the stream of received samples.

Both tables are partitioned by a hash of the site, and a batch rewrites only the buckets that contain
its sites. The number of ``buckets`` must not change for the lifetime of a table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listpulse.functions.times import seconds_between
from listpulse.operators.fleet import SCRAPE_INTERVAL, SCRAPE_TIMEOUT
from listpulse.operators.history import SCRAPE_KEY, SERIES_KEY, merge_samples
from listpulse.operators.sessions import with_session_start
from listpulse.operators.skew import spread_join
from listpulse.sinks.tables import ParquetTable
from listpulse.sources.schemas import RECEIVED_SAMPLES_SCHEMA
from listpulse.streaming.job import StreamJob


class LatestSamplesStream(StreamJob):
    """Stores only the samples of each site's latest scrape, as its metrics page would show them."""

    def __init__(self, spark: SparkSession, output: str, buckets: int = 8):
        super().__init__(spark, output)
        self._bucket = _site_bucket(buckets)
        self._table = ParquetTable(
            spark,
            f"{output}/current",
            f"{RECEIVED_SAMPLES_SCHEMA}, bucket int",
            "bucket",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch.withColumn("bucket", self._bucket), self._keep_newest)

    def result(self) -> DataFrame:
        return self._table.read().select(*SERIES_KEY, "snapshot_ts", "value")

    def _keep_newest(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        samples = stored.unionByName(incoming)
        latest_scrapes = samples.groupBy("site").agg(
            F.max("snapshot_ts").alias("snapshot_ts")
        )
        return merge_samples(
            spread_join(samples, latest_scrapes, SCRAPE_KEY, "left_semi")
        ).withColumn("bucket", self._bucket)


class ScrapeGapStream(StreamJob):
    """Detects gaps longer than ``max_gap`` between consecutive scrapes of a site.

    The table has one row per session of scrapes, from ``first_seen`` to ``last_seen``, with the gap
    that follows it. That is enough to merge any late-arriving scrape, so the table grows with the number
    of gaps rather than the number of scrapes. ``resumed_at`` is null for a site's latest session.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_gap: timedelta = SCRAPE_INTERVAL + SCRAPE_TIMEOUT,
        buckets: int = 8,
    ):
        super().__init__(spark, output)
        self._max_gap = max_gap
        self._bucket = _site_bucket(buckets)
        schema = "site string, first_seen timestamp_ntz, last_seen timestamp_ntz, resumed_at timestamp_ntz, bucket int"
        self._table = ParquetTable(spark, f"{output}/gaps", schema, "bucket")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        snapshot_ts = F.col("snapshot_ts")
        scrapes = batch.select(
            "site", snapshot_ts.alias("first_seen"), snapshot_ts.alias("last_seen")
        ).distinct()
        self._table.merge(scrapes.withColumn("bucket", self._bucket), self._chain)

    def result(self) -> DataFrame:
        gap_seconds = seconds_between(F.col("last_seen"), F.col("resumed_at")).cast(
            "double"
        )
        gaps = self._table.read().filter(F.isnotnull("resumed_at"))
        return gaps.select(
            "site", "last_seen", "resumed_at", gap_seconds.alias("gap_seconds")
        )

    def _chain(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            with_session_start(
                stored.drop("resumed_at").unionByName(incoming), "site", self._max_gap
            )
            .groupBy("site", "bucket", F.col("started_at").alias("first_seen"))
            .agg(F.max("last_seen").alias("last_seen"))
            .withColumn(
                "resumed_at",
                F.lead("first_seen").over(
                    Window.partitionBy("site").orderBy("first_seen")
                ),
            )
        )


def _site_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("site"), F.lit(buckets)).cast("int")
