"""Per-series statistics: backlog forecasting and outlier detection.

A series has a data point at every successful scrape of its site, and a missing sample is treated as 0.
Most series are sparse, so these implicit zeros are counted rather than materialized as rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.times import HOUR, timestamp_ntz_literal, seconds_between
from listpulse.operators.history import (
    SCRAPE_KEY,
    SERIES_KEY,
    good_samples,
    get_successful_scrapes,
)
from listpulse.operators.skew import spread_join
from listpulse.workspace import materialize

BACKLOG_METRICS = (
    "pending_requests_total",
    "pending_tokens_expired_total",
    "workflow_states_total",
)
OUTLIER_METRICS = ("bouncing_members_total", *BACKLOG_METRICS)


def forecast_backlogs(
    raw_samples: DataFrame, horizon: timedelta = HOUR, min_points: int = 10
) -> DataFrame:
    """Forecast each backlog ``horizon`` past the last successful scrape, using least-squares linear regression.

    Sites with fewer than ``min_points`` successful scrapes are excluded, and forecasts are floored at 0.
    Time is centred on the site's mean scrape time. This keeps the sums numerically stable and means
    that implicit zeros contribute nothing to either regression sum.
    """
    site_window = Window.partitionBy("site")
    hours = (
        seconds_between(
            F.min("snapshot_ts").over(site_window), F.col("snapshot_ts")
        ).cast("double")
        / 3600
    )
    scrapes = (
        get_successful_scrapes(raw_samples)
        .filter(F.col("scrapes") >= max(min_points, 2))
        .withColumn("time", hours)
        .withColumn("time", F.col("time") - F.avg("time").over(site_window))
        .withColumns(
            {
                "time_spread": F.sum(F.col("time") ** 2).over(site_window),
                "last_time": F.max("time").over(site_window),
            }
        )
    )
    num_points = F.max("scrapes")
    slope = F.sum(F.col("time") * F.col("value")) / F.max("time_spread")
    forecast = F.sum("value") / num_points + slope * (
        F.max("last_time") + horizon / HOUR
    )
    return (
        good_samples(raw_samples, F.col("metric").isin(*BACKLOG_METRICS), scrapes)
        .groupBy(SERIES_KEY)
        .agg(
            num_points.alias("points"),
            slope.alias("slope_per_hour"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )


def score_outliers(
    raw_samples: DataFrame,
    train_until: datetime,
    min_score: float = 5,
    min_points: int = 10,
) -> DataFrame:
    """Return the points at or after ``train_until`` with an outlier score of at least ``min_score``.

    Earlier points form the training set, and a site needs at least ``min_points`` of them. ``baseline``
    is their median, ``spread`` is their median absolute deviation (MAD) floored at 1, and ``score`` is
    ``(value - baseline) / spread``.
    """
    is_training = F.col("snapshot_ts") < timestamp_ntz_literal(train_until)
    scrapes = (
        get_successful_scrapes(raw_samples)
        .select(
            *SCRAPE_KEY,
            F.count_if(is_training)
            .over(Window.partitionBy("site"))
            .alias("training_points"),
        )
        .filter(F.col("training_points") >= max(min_points, 1))
    )
    samples = good_samples(raw_samples, F.col("metric").isin(*OUTLIER_METRICS), scrapes)
    candidates = materialize(
        _with_baseline(samples, is_training).filter(
            F.isnull("snapshot_ts") | ~is_training
        ),
        "levels",
    )

    score = (F.col("value") - F.col("baseline")) / F.col("spread")
    flagged = candidates.withColumn("score", score).filter(F.col("score") >= min_score)
    # With a negative baseline, even the implicit 0 of a missing sample can be an outlier.
    flagged_zeros = flagged.filter(F.isnull("snapshot_ts")).drop("snapshot_ts")
    imputed_outliers = spread_join(
        flagged_zeros, scrapes.filter(~is_training).select(SCRAPE_KEY), "site"
    ).join(candidates, [*SERIES_KEY, "snapshot_ts"], "left_anti")
    outliers = flagged.filter(F.isnotnull("snapshot_ts")).unionByName(imputed_outliers)
    return outliers.select(
        *SERIES_KEY, "snapshot_ts", "value", "baseline", "spread", "score"
    )


def _with_baseline(samples: DataFrame, is_training: Column) -> DataFrame:
    """Add ``baseline`` and ``spread``, plus one null-timestamp row per series representing its missing points."""
    series_window = Window.partitionBy(*SERIES_KEY)
    observed = F.struct(
        "snapshot_ts", "value", is_training.cast("long").alias("weight")
    )
    imputed = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"),
        F.lit(0.0).alias("value"),
        (F.col("training_points") - F.count_if(is_training).over(series_window)).alias(
            "weight"
        ),
    )
    is_first = F.col("snapshot_ts") == F.min("snapshot_ts").over(series_window)

    def weighted_median(value: Column) -> Column:
        return F.percentile(value, 0.5, F.col("weight")).over(series_window)

    return (
        samples.select(
            *SERIES_KEY,
            F.when(is_first, F.array(observed, imputed))
            .otherwise(F.array(observed))
            .alias("points"),
        )
        .select(*SERIES_KEY, F.inline("points"))
        .withColumn("baseline", weighted_median(F.col("value")))
        .withColumn(
            "spread",
            F.greatest(
                weighted_median(F.abs(F.col("value") - F.col("baseline"))), F.lit(1.0)
            ),
        )
    )
