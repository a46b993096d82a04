"""Bounce aggregations by recipient domain and time, and burst detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.emails import recipient_domain
from listpulse.functions.labels import label_text
from listpulse.functions.times import floor_time
from listpulse.operators.sessions import with_session_start
from listpulse.operators.skew import find_frequent_values, spread_join

BURST_GAP = timedelta(seconds=300)
MIN_BURST_SIZE = 10

BOUNCE_KEY = ["list_id", "email", "bounced_at"]
RUN_KEY = ["recipient_domain", "started_at", "ended_at"]


def is_unprocessed() -> Column:
    """Return a predicate for unprocessed bounces. A null ``processed`` flag counts as unprocessed."""
    return ~F.col("processed").eqNullSafe(True)


def count_by_recipient_domain(bounces: DataFrame) -> DataFrame:
    """Count bounces by UTC day and recipient domain. ``day_share`` sums to 1 per day."""
    dated_bounces = bounces.filter(F.isnotnull("bounced_at")).withColumn(
        "bounce_date", F.col("bounced_at").cast("date")
    )
    domain_counts = dated_bounces.groupBy(
        "bounce_date", recipient_domain(F.col("email")).alias("recipient_domain")
    ).agg(
        F.count("*").alias("bounces"),
        F.count_if(is_unprocessed()).alias("unprocessed"),
        F.count_distinct("email").alias("recipients"),
        F.count_distinct("list_id").alias("lists"),
    )
    with_day_total = spread_join(
        domain_counts, dated_bounces.groupBy("bounce_date").count(), "bounce_date"
    )
    return with_day_total.select(
        *domain_counts.columns, (F.col("bounces") / F.col("count")).alias("day_share")
    )


def count_by_sliding_window(
    bounces: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count total and unprocessed bounces per list and sliding window. Supports batch and streaming input."""
    return (
        bounces.groupBy(
            F.window("bounced_at", window_duration, slide_duration),
            label_text(F.col("list_id")).alias("list_id"),
        )
        .agg(
            F.count("*").alias("bounces"),
            F.count_if(is_unprocessed()).alias("unprocessed"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "list_id",
            "bounces",
            "unprocessed",
        )
    )


def detect_bursts(
    bounces: DataFrame, max_gap: timedelta = BURST_GAP, min_size: int = MIN_BURST_SIZE
) -> DataFrame:
    """Find runs of at least ``min_size`` bounces for one recipient domain, each within ``max_gap`` of the previous.

    Bounces are deduplicated on list, email and timestamp. Large providers skew the data, so a domain's
    bounces are never sorted in a single partition. All bounces in a time bucket of length ``max_gap``
    necessarily belong to the same run, so only the buckets are sessionised.
    """
    return summarise_large_runs(
        merge_runs(to_singleton_runs(bounces), max_gap), min_size
    )


def to_singleton_runs(bounces: DataFrame) -> DataFrame:
    """Convert each distinct bounce to a single-bounce run.

    A *run* is identified by ``recipient_domain``, ``started_at`` and ``ended_at``, and has one row per
    ``list_id`` with that list's ``bounces``. This keeps distinct list counts exact when runs are merged.
    """
    bounced_at = F.col("bounced_at")
    return (
        bounces.filter(bounced_at.isNotNull())
        .select(BOUNCE_KEY)
        .distinct()
        .select(
            recipient_domain(F.col("email")),
            bounced_at,
            bounced_at,
            "list_id",
            F.lit(1).cast("long"),
        )
        .toDF(*RUN_KEY, "list_id", "bounces")
        .filter(F.col("recipient_domain") != "")
    )


def merge_runs(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a domain's runs that overlap or are at most ``max_gap`` apart. Input runs must not share bounces."""
    bucket_key = ["recipient_domain", "slot"]
    bucketed_runs = runs.withColumn("slot", floor_time(F.col("started_at"), max_gap))
    spans = bucketed_runs.groupBy(bucket_key).agg(
        F.min("started_at").alias("first_seen"), F.max("ended_at").alias("last_seen")
    )
    ended_at = (
        F.max("last_seen")
        .over(Window.partitionBy("recipient_domain", "started_at"))
        .alias("ended_at")
    )
    sessions = with_session_start(spans, "recipient_domain", max_gap).select(
        *bucket_key, "started_at", ended_at
    )
    joined = spread_join(
        bucketed_runs.drop("started_at", "ended_at"), sessions, bucket_key
    )
    return joined.groupBy(*RUN_KEY, "list_id").agg(F.sum("bounces").alias("bounces"))


def summarise_large_runs(runs: DataFrame, min_size: int) -> DataFrame:
    """Return one row per run of at least ``min_size`` bounces, with its ``bounces`` and ``lists`` counts."""
    totals = runs.groupBy(RUN_KEY).agg(
        F.sum("bounces").alias("bounces"), F.count("list_id").alias("lists")
    )
    return totals.filter(F.col("bounces") >= min_size)


def find_frequent_recipients(
    bounces: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Use a sketch to find emails that account for at least ``min_share`` of bounces, such as mail loops.

    There are no false negatives, and no email below ``min_share - tolerance`` is reported. The error in
    ``estimate`` is at most ``tolerance * total``, where ``total`` is the number of bounces with an email.
    """
    return find_frequent_values(bounces, "email", min_share, tolerance)
