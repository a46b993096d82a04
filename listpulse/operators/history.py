"""Metric history for multiple sites, built from the raw samples received by a monitor.

Received samples can be late, duplicated or corrected. Deduplication keeps the row with the latest
``received_at``, breaking ties by highest value. A *scrape* is one ``snapshot_ts`` of one site; it is
*successful* if its unlabelled ``exporter_up`` is 1.

The data can be heavily skewed by site, so no step puts all of a site's samples in one partition.
Windows run over a single series or over one row per scrape, both of which only grow with time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from listpulse.functions.times import floor_time
from listpulse.operators.families import DURATION, UP
from listpulse.operators.skew import (
    get_shuffle_partitions,
    spread_join,
    estimate_num_partitions,
)
from listpulse.workspace import materialize

SCRAPE_KEY = ["site", "snapshot_ts"]
SERIES_KEY = ["site", "metric", "series"]
SAMPLE_KEY = ["site", "snapshot_ts", "metric", "series"]


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by scrape time."""
    return Window.partitionBy(*SERIES_KEY).orderBy("snapshot_ts")


def is_unlabelled(metric: str) -> Column:
    """Return a predicate matching the unlabelled samples of ``metric``."""
    return (F.col("metric") == metric) & (F.col("series") == "")


def latest_received_row(condition: Column | None = None) -> Column:
    """Aggregate to the latest ``(received_at, value)`` struct matching ``condition``, or null if none match."""
    row = F.struct("received_at", "value")
    return F.max(row if condition is None else F.when(condition, row))


def aggregate_received(
    received_df: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Group received rows by ``keys`` and apply aggregates that use :func:`latest_received_row`.

    Spark uses a sort-based aggregate for the max of a struct, and its fast prefix comparison covers only
    the first eight bytes of the first key. Site and metric names often share that prefix, so a key hash
    goes first. Samples from one scrape share a hash, which keeps them adjacent for much better compression.
    """
    hash_keys = SCRAPE_KEY if set(SCRAPE_KEY) <= set(keys) else keys
    return (
        received_df.groupBy(F.xxhash64(*hash_keys).alias("key_hash"), *keys)
        .agg(*agg_exprs)
        .drop("key_hash")
    )


def deduplicate_samples(received_df: DataFrame, *derived_columns: str) -> DataFrame:
    """Return the latest value of each sample, keeping any ``derived_columns`` computed from its key."""
    return aggregate_received(
        received_df,
        [*SAMPLE_KEY, *derived_columns],
        latest_received_row()["value"].alias("value"),
    )


def merge_samples(
    received_df: DataFrame,
    existing_df: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per sample with ``value``, ``received_at`` and ``first_received_at``.

    ``existing_df`` is a previous result to upsert into. Merges are idempotent and order-independent.
    Rows are shuffled once, without pre-sorting, into ``num_partitions`` range partitions on the sample key.
    These stay balanced despite site or scrape skew, and co-locate similar rows, which compress well.
    """
    samples_df = received_df.select(
        *SAMPLE_KEY,
        "value",
        "received_at",
        F.col("received_at").alias("first_received_at"),
    )
    if existing_df is not None:
        samples_df = existing_df.select(samples_df.columns).union(samples_df)
    samples_df = (
        samples_df.repartitionByRange(num_partitions, *SAMPLE_KEY)
        if num_partitions
        else samples_df.repartitionByRange(*SAMPLE_KEY)
    )
    merged_df = aggregate_received(
        samples_df,
        SAMPLE_KEY,
        latest_received_row().alias("row"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return merged_df.select(
        *SAMPLE_KEY, "row.value", "row.received_at", "first_received_at"
    )


def get_scrape_status(received_df: DataFrame) -> DataFrame:
    """Return the deduplicated ``exporter_up`` sample of every scrape that has one."""
    return deduplicate_samples(received_df.filter(is_unlabelled(UP.name)))


def get_successful_scrapes(received_df: DataFrame, upcoming: int = 1) -> DataFrame:
    """Return one row per successful scrape.

    ``ordinal`` numbers a site's successful scrapes from 1, ``scrapes`` is their count, and the ``upcoming``
    column holds the timestamps of up to ``upcoming`` subsequent ones. Spark prunes any unused columns.
    """
    window = series_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        get_scrape_status(received_df)
        .filter(F.col("value") == 1)
        .select(
            *SCRAPE_KEY,
            F.row_number().over(window).alias("ordinal"),
            F.count("*").over(unbounded_window).alias("scrapes"),
            F.array_compact(
                F.array(
                    *[
                        F.lead("snapshot_ts", offset + 1).over(window)
                        for offset in range(upcoming)
                    ]
                )
            ).alias("upcoming"),
        )
    )


def good_samples(
    received_df: DataFrame,
    condition: Column | None = None,
    scrapes_df: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the deduplicated samples of successful scrapes, joined with their scrape's columns.

    Deduplication partitions by series, so downstream per-series windows need no additional shuffle.

    Args:
        received_df: the received samples.
        condition: a predicate on ``metric`` and ``series``, pushed down to the scan.
        scrapes_df: the result of :func:`get_successful_scrapes`, if the caller has added columns or filtered it.
        tasks: the number of partitions to distribute the series across; by default Spark chooses.
    """
    scrapes_df = (
        get_successful_scrapes(received_df) if scrapes_df is None else scrapes_df
    )
    samples_df = (
        received_df if condition is None else received_df.filter(condition)
    ).select(*SAMPLE_KEY, "value", "received_at")
    samples_df = spread_join(samples_df, scrapes_df, SCRAPE_KEY)
    samples_df = (
        samples_df.repartition(tasks, *SERIES_KEY)
        if tasks
        else samples_df.repartition(*SERIES_KEY)
    )
    scrape_columns = [
        F.first(name).alias(name)
        for name in scrapes_df.columns
        if name not in SCRAPE_KEY
    ]
    return aggregate_received(
        samples_df,
        SAMPLE_KEY,
        latest_received_row()["value"].alias("value"),
        *scrape_columns,
    )


def downsample(
    received_df: DataFrame, bucket: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Aggregate each series into clock-aligned windows of length ``bucket``. Missing samples are not filled in.

    Samples are shuffled once, by site, time bucket and a salt hashed from the series. The bucket's successful
    scrape times are replicated for each salt, so deduplication and aggregation need no further shuffle.
    """
    num_salts = min(get_shuffle_partitions(received_df), 64)
    bucket_start = floor_time(F.col("snapshot_ts"), bucket)
    partition_keys = ["site", "bucket_start", "share"]
    scrape_times_df = (
        get_successful_scrapes(received_df)
        .groupBy("site", bucket_start.alias("bucket_start"))
        .agg(F.collect_list("snapshot_ts").alias("good_times"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    salted_df = received_df.withColumns(
        {
            "bucket_start": bucket_start,
            "share": F.pmod(F.hash("metric", "series"), F.lit(num_salts)),
        }
    )
    samples_df = (
        salted_df.repartition(*partition_keys)
        .join(scrape_times_df, partition_keys)
        .filter(F.array_contains("good_times", F.col("snapshot_ts")))
    )
    return (
        aggregate_received(
            samples_df,
            [*SAMPLE_KEY, "bucket_start", "share"],
            latest_received_row()["value"].alias("value"),
        )
        .groupBy(*SERIES_KEY, "bucket_start", "share")
        .agg(
            F.count("*").alias("points"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "snapshot_ts").alias("last_value"),
        )
        .drop("share")
    )


def compact_to_intervals(received_df: DataFrame) -> DataFrame:
    """Run-length encode each series into intervals of consecutive successful scrapes with the same value.

    The encoding is lossless. ``valid_to`` is the site's next successful scrape after the run, or null.
    A successful scrape that lacks the series ends a run; a gap in time doesn't.
    """
    window = series_window()
    continues_run = (F.lag("ordinal").over(window) == F.col("ordinal") - 1) & (
        F.lag("value").over(window) == F.col("value")
    )
    return (
        good_samples(received_df, tasks=estimate_num_partitions(received_df))
        .withColumn(
            "run_start", F.when(continues_run, None).otherwise(F.col("snapshot_ts"))
        )
        .withColumn(
            "valid_from",
            F.max("run_start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*SERIES_KEY, "valid_from")
        .agg(
            F.max_by(F.get("upcoming", 0), "ordinal").alias("valid_to"),
            F.max("value").alias("value"),
            F.count("*").alias("points"),
        )
    )


def diff_first_and_latest_scrapes(received_df: DataFrame) -> DataFrame:
    """Return the series that appeared, vanished or changed between a site's first and latest successful scrapes."""
    boundary_scrapes_df = get_successful_scrapes(received_df).filter(
        (F.col("scrapes") > 1) & F.col("ordinal").isin(1, F.col("scrapes"))
    )
    # Materialize the boundary scrapes so Spark knows their size and can drop other samples before any shuffle.
    samples_df = spread_join(
        received_df.filter(F.col("metric") != DURATION.name),
        materialize(boundary_scrapes_df, "end-scrapes"),
        SCRAPE_KEY,
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "appeared")
        .when(new_value.isNull(), "vanished")
        .otherwise("changed")
    )
    comparison_df = aggregate_received(
        samples_df,
        SERIES_KEY,
        latest_received_row(F.col("ordinal") == 1)["value"].alias("old_value"),
        latest_received_row(F.col("ordinal") > 1)["value"].alias("new_value"),
    )
    return comparison_df.filter(~old_value.eqNullSafe(new_value)).select(
        *SERIES_KEY,
        change_type.alias("change"),
        old_value,
        new_value,
        (F.zeroifnull(new_value) - F.zeroifnull(old_value)).alias("delta"),
    )
