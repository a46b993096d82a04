"""Store metric history in persistent tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.times import HOUR, floor_time, timestamp_ntz_literal
from listpulse.jobs.scrape import Scrape
from listpulse.operators import exposition, history
from listpulse.operators.samples import SAMPLES
from listpulse.operators.skew import get_shuffle_partitions, estimate_num_partitions
from listpulse.sinks.tables import ParquetTable, publish
from listpulse.sinks.text import write_text
from listpulse.sources.schemas import RECEIVED_SAMPLES_SCHEMA


class SnapshotHistory:
    """Scrape history of a single server, stored in ``<output>/history`` with one partition per snapshot.

    Each snapshot is written atomically. Storing it again overwrites only its own partition.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._table = ParquetTable(
            spark,
            f"{output}/history",
            f"snapshot_ts timestamp_ntz, {SAMPLES}",
            "snapshot_ts",
        )

    def store(self, snapshots_df: DataFrame) -> None:
        """Store the samples of any number of snapshots, keyed by ``snapshot_ts``."""
        self._table.replace_partitions(snapshots_df)

    def store_scrape(self, scrape: Scrape, snapshot_ts: datetime) -> None:
        """Store one scrape, whether it succeeded or not."""
        self.store(
            scrape.samples().withColumn(
                "snapshot_ts", timestamp_ntz_literal(snapshot_ts)
            )
        )

    def read(self, timestamps: Collection[datetime] | None = None) -> DataFrame:
        """Return the samples for the given snapshot timestamps (default: all)."""
        return self._table.read(timestamps)


class SampleHistory:
    """Deduplicated samples from multiple sites, stored in ``<output>/merged`` and partitioned by hour."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{RECEIVED_SAMPLES_SCHEMA}, first_received_at timestamp_ntz, hour timestamp_ntz"
        self._table = ParquetTable(spark, f"{output}/merged", schema, "hour")

    def merge(self, received_df: DataFrame) -> None:
        """Upsert new and corrected samples, regardless of how late they arrive.

        Only the hourly partitions present in ``received_df`` are read and written. The merge is
        idempotent, so it is safe to replay or to retry after an interruption.
        """
        table = self._table.without_write_sort()
        hour = floor_time(F.col("snapshot_ts"), HOUR)

        def upsert_samples(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            num_partitions = estimate_num_partitions(
                existing_df, existing_df.count() + incoming_df.count()
            )
            # The table repartitions writes that span many hours, and that shuffle needs at least as many tasks.
            table.spark.conf.set(
                "spark.sql.shuffle.partitions",
                max(num_partitions, get_shuffle_partitions(existing_df)),
            )
            return history.merge_samples(
                incoming_df, existing_df, num_partitions
            ).withColumn("hour", hour)

        table.merge(received_df.withColumn("hour", hour), upsert_samples)

    def read(self) -> DataFrame:
        """Return every sample with its current value and its first and last received timestamps."""
        return self._table.read().drop("hour")


def publish_summaries(
    received_df: DataFrame, output: str, bucket: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Write per-bucket summaries to ``<output>/summaries`` and return the stored table.

    Buckets present in ``received_df`` are overwritten and the rest are preserved, so pass complete buckets.
    """
    summaries_df = history.downsample(received_df, bucket)
    table = ParquetTable.like(summaries_df, f"{output}/summaries", "bucket_start")
    table.replace_partitions(summaries_df)
    return table.read()


def publish_intervals(received_df: DataFrame, output: str) -> DataFrame:
    """Write the history as intervals of constant value to ``<output>/intervals`` and return them."""
    return publish(history.compact_to_intervals(received_df), f"{output}/intervals")


def export_pages(
    received_df: DataFrame,
    output: str,
    prefix: str = exposition.DEFAULT_PREFIX,
    gzip: bool = False,
) -> DataFrame:
    """Write one metrics page per site and scrape to ``<output>/pages`` and return the lines."""
    ordered_df = exposition.in_page_order(
        received_df, history.SCRAPE_KEY, estimate_num_partitions(received_df)
    )
    lines_df = exposition.render(
        history.deduplicate_samples(ordered_df, "position"), prefix, history.SCRAPE_KEY
    )
    write_text(
        exposition.page_text(lines_df, history.SCRAPE_KEY), f"{output}/pages", gzip
    )
    return lines_df.filter(F.col("kind") != exposition.TITLE)
