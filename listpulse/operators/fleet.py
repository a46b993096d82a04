"""Reports on a fleet of monitored sites, computed from received samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.labels import ESCAPED_TEXT_PATTERN, unescape
from listpulse.functions.times import MINUTE, ceil_time, seconds_between
from listpulse.operators.families import DATA_FAMILIES, DURATION, UP, position
from listpulse.operators.history import (
    SAMPLE_KEY,
    SCRAPE_KEY,
    good_samples,
    get_successful_scrapes,
    is_unlabelled,
    get_scrape_status,
    aggregate_received,
    deduplicate_samples,
    latest_received_row,
)
from listpulse.operators.skew import spread_join, estimate_num_partitions
from listpulse.workspace import materialize

SCRAPE_INTERVAL = timedelta(seconds=60)
SCRAPE_TIMEOUT = timedelta(seconds=30)


def availability(
    received_df: DataFrame, timeout: timedelta = SCRAPE_TIMEOUT
) -> DataFrame:
    """Report each site's scrape success rate, duration percentiles and number of scrapes over ``timeout``.

    Percentiles use the nearest-rank method, so they are observed durations rather than interpolated.
    """
    is_status = is_unlabelled(UP.name)
    is_duration = is_unlabelled(DURATION.name)
    health_df = aggregate_received(
        received_df.filter(is_status | is_duration),
        SCRAPE_KEY,
        latest_received_row(is_status)["value"].alias("up"),
        latest_received_row(is_duration)["value"].alias("seconds"),
    )
    site_window = Window.partitionBy("site")
    rank_columns = {
        "timed": F.count("seconds").over(site_window),
        "not_slower": F.count("seconds").over(site_window.orderBy("seconds")),
    }

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("not_slower") * 100 >= F.col("timed") * percent
        return F.min(F.when(reaches_percentile, F.col("seconds"))).alias(
            f"p{percent}_seconds"
        )

    scrape_count = F.count("*")
    success_count = F.count_if(F.col("up") == 1)
    failure_count = F.count_if(F.col("up") == 0)
    return (
        received_df.select(SCRAPE_KEY)
        .distinct()
        .join(health_df, SCRAPE_KEY, "left")
        .withColumns(rank_columns)
        .groupBy("site")
        .agg(
            scrape_count.alias("scrapes"),
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            (scrape_count - success_count - failure_count).alias("no_status"),
            (success_count / scrape_count).alias("availability"),
            F.count_if(F.col("seconds") > timeout.total_seconds()).alias(
                "over_timeout"
            ),
            percentile(50),
            percentile(95),
        )
    )


def failed_scrape_progress(received_df: DataFrame) -> DataFrame:
    """Report each failed scrape's progress. No data indicates a connection failure, partial data a broken table."""
    family_names = [family.name for family in DATA_FAMILIES]
    failed_df = materialize(
        get_scrape_status(received_df).filter(F.col("value") == 0).select(SCRAPE_KEY),
        "failed-scrapes",
    )
    delivered_df = received_df.filter(F.col("metric").isin(family_names)).select(
        SAMPLE_KEY
    )
    progress_df = (
        spread_join(delivered_df, failed_df, SCRAPE_KEY, "left_semi")
        .distinct()
        .groupBy(*SCRAPE_KEY, position(F.col("metric")).alias("position"))
        .count()
        .groupBy(SCRAPE_KEY)
        .agg(
            F.sum("count").alias("samples"),
            F.count("*").alias("families"),
            F.max("position").alias("last_position"),
        )
        .withColumn(
            "last_family", F.element_at(F.lit(family_names), F.col("last_position"))
        )
    )
    return failed_df.join(progress_df, SCRAPE_KEY, "left").fillna(0)


def series_cardinality(received_df: DataFrame) -> DataFrame:
    """Count series per site and metric across successful scrapes. Steady series appear in all of them."""
    samples_df = spread_join(
        received_df.select(SAMPLE_KEY).distinct(),
        get_successful_scrapes(received_df),
        SCRAPE_KEY,
    )
    family_key = ["site", "metric", "scrapes"]
    counts_df = samples_df.groupingSets(
        [[*family_key, "series"], [*family_key, "ordinal"]],
        *family_key,
        "series",
        "ordinal",
    ).count()

    is_series_group = F.isnotnull("series")
    is_scrape_group = F.isnotnull("ordinal")
    sample_count = F.col("count")
    return counts_df.groupBy("site", "metric").agg(
        F.sum(F.when(is_scrape_group, sample_count)).alias("samples"),
        F.count_if(is_series_group).alias("distinct_series"),
        F.max(F.when(is_scrape_group, sample_count)).alias("peak_series"),
        F.sum(
            F.when(F.col("ordinal") == F.col("scrapes"), sample_count).otherwise(0)
        ).alias("latest_series"),
        F.count_if(is_series_group & (sample_count == F.col("scrapes"))).alias(
            "steady_series"
        ),
    )


def compute_bounce_ratios(received_df: DataFrame) -> DataFrame:
    """Compute the ratio of bouncing members to members for each list and successful scrape.

    Both families are grouped by their list label, so one shuffle deduplicates and pairs them.
    """
    is_members_metric = F.col("metric") == "members_total"
    is_bouncing_metric = F.col("metric") == "bouncing_members_total"
    list_label_pattern = rf'\Alist_id=("{ESCAPED_TEXT_PATTERN}")'
    quoted_list_id = F.when(
        is_members_metric,
        F.regexp_extract("series", rf'{list_label_pattern},role="member"\z', 1),
    ).otherwise(F.regexp_extract("series", rf"{list_label_pattern}\z", 1))
    counts_df = aggregate_received(
        received_df.filter(is_members_metric | is_bouncing_metric)
        .withColumn("quoted", quoted_list_id)
        .filter(F.col("quoted") != ""),
        [*SCRAPE_KEY, "quoted"],
        latest_received_row(is_members_metric)["value"].alias("members"),
        F.coalesce(latest_received_row(is_bouncing_metric)["value"], F.lit(0.0)).alias(
            "bouncing"
        ),
    )
    return spread_join(
        counts_df.filter(F.isnotnull("members")),
        get_successful_scrapes(received_df),
        SCRAPE_KEY,
    ).select(
        *SCRAPE_KEY,
        unescape(F.substring("quoted", 2, F.length("quoted") - 2)).alias("list_id"),
        "members",
        "bouncing",
        F.try_divide("bouncing", "members").alias("ratio"),
    )


def compute_fleet_totals(
    received_df: DataFrame, stale_after: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sum each ``*_total`` gauge across all sites at every minute boundary.

    Each site contributes its latest successful scrape as of that minute, unless it is at least
    ``stale_after`` old. Series are pre-aggregated per scrape, so only the sums are repeated per minute.
    """
    scrape_totals_df = (
        deduplicate_samples(received_df.filter(F.col("metric").endswith("_total")))
        .groupBy(*SCRAPE_KEY, "metric")
        .agg(F.sum("value").alias("value"))
    )
    first_minute = ceil_time(F.col("snapshot_ts"), MINUTE)
    valid_until = F.least(
        F.get("upcoming", 0), F.col("snapshot_ts") + F.lit(stale_after)
    )
    scrape_minutes_df = (
        get_successful_scrapes(received_df)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(stale_after // MINUTE)))
        )
        .withColumn("minute_ts", first_minute + F.lit(MINUTE) * F.col("offset"))
        .filter(F.col("minute_ts") < valid_until)
    )
    return (
        spread_join(scrape_totals_df, scrape_minutes_df, SCRAPE_KEY)
        .groupBy("minute_ts", "metric")
        .agg(F.count("*").alias("sites"), F.sum("value").alias("total"))
    )


def estimate_gauge_quantiles(
    received_df: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of each metric over successful scrapes, for setting alert thresholds.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    Tasks aggregate their samples locally, so even a very large family only needs small sketches merged.
    """
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        good_samples(received_df)
        .groupBy("metric")
        .agg(
            F.count("*").alias("samples"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
        )
        .select(
            "metric", "samples", F.explode("estimates").alias("percent", "estimate")
        )
        .select("metric", "percent", "samples", "estimate")
    )


def build_delivery_report(
    received_df: DataFrame, late_after: timedelta = SCRAPE_INTERVAL + SCRAPE_TIMEOUT
) -> DataFrame:
    """Report sample delivery statistics per site, which show how long its history can still change.

    Of the ``samples``, ``repeated`` counts those delivered more than once, ``disputed`` those with
    conflicting values, and ``late`` those first received more than ``late_after`` after their scrape.
    ``max_delay_seconds`` is the longest delay between a scrape and any of its deliveries.
    """
    # Repartition first: duplicates are rare, so map-side aggregation would only buffer a whole file split in memory.
    repartitioned_df = received_df.repartitionByRange(
        estimate_num_partitions(received_df), *SAMPLE_KEY
    )
    samples_df = repartitioned_df.groupBy(SAMPLE_KEY).agg(
        F.count("*").alias("deliveries"),
        (F.min("value") < F.max("value")).alias("disputed"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return samples_df.groupBy("site").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("samples"),
        F.count_if(F.col("deliveries") > 1).alias("repeated"),
        F.count_if("disputed").alias("disputed"),
        F.count_if(F.col("first_at") - F.col("snapshot_ts") > F.lit(late_after)).alias(
            "late"
        ),
        F.max(seconds_between(F.col("snapshot_ts"), F.col("last_at")))
        .cast("double")
        .alias("max_delay_seconds"),
    )
