"""Exports, rollups and reports built from the received samples in ``scrape_sample``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.jobs.history import export_pages, publish_intervals, publish_summaries
from listpulse.operators import exposition, fleet, history, trends
from listpulse.sources.warehouse import Warehouse
from listpulse.workspace import new_scratch_path

# Scrapes before this time form the training set for outlier detection.
TRAINING_END = datetime(2024, 1, 15)


def exposition_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = exposition.DEFAULT_PREFIX,
) -> DataFrame:
    """Write one metrics page in text exposition format per site and scrape, and return the TYPE and sample lines."""
    lines = export_pages(
        Warehouse(spark, data_dir).received_samples(),
        output or new_scratch_path(spark, "pages"),
        prefix,
    )
    return lines.filter(F.col("kind") != exposition.HELP)


def history_downsample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample every series to 15-minute summaries and publish them for long-term storage."""
    return publish_summaries(
        Warehouse(spark, data_dir).received_samples(),
        output or new_scratch_path(spark, "summaries"),
    )


def history_change_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the intervals during which each series had a constant value."""
    return publish_intervals(
        Warehouse(spark, data_dir).received_samples(),
        output or new_scratch_path(spark, "intervals"),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each site's first and latest successful scrapes."""
    return history.diff_first_and_latest_scrapes(
        Warehouse(spark, data_dir).received_samples()
    )


def scrape_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's scrape success rate and duration."""
    return fleet.availability(Warehouse(spark, data_dir).received_samples())


def failed_scrape_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last metric family emitted by each failed scrape."""
    return fleet.failed_scrape_progress(Warehouse(spark, data_dir).received_samples())


def sample_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's late, duplicate and conflicting samples, to assess how long its history takes to stabilize."""
    return fleet.build_delivery_report(Warehouse(spark, data_dir).received_samples())


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series per site and metric family, for capacity planning."""
    return fleet.series_cardinality(Warehouse(spark, data_dir).received_samples())


def bounce_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's ratio of bouncing members per scrape."""
    return fleet.compute_bounce_ratios(Warehouse(spark, data_dir).received_samples())


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each gauge across all sites per minute."""
    return fleet.compute_fleet_totals(Warehouse(spark, data_dir).received_samples())


def approx_gauge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of every gauge across all sites."""
    return fleet.estimate_gauge_quantiles(Warehouse(spark, data_dir).received_samples())


def backlog_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every moderation, token and workflow backlog one hour ahead."""
    return trends.forecast_backlogs(Warehouse(spark, data_dir).received_samples())


def gauge_outlier_scores(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_END
) -> DataFrame:
    """Flag values far above their series' baseline, computed from scrapes before ``train_until``."""
    return trends.score_outliers(
        Warehouse(spark, data_dir).received_samples(), train_until
    )
