"""Six health alerts for a list server, evaluated over its metric history.

========================== ==================================== ================================
alert                      fires when                           likely cause
========================== ==================================== ================================
``collection_down``        a scrape failed                      collector or connection broken
``list_emergency``         a list is in emergency mode          an owner has stopped the list
``held_queue_growing``     a list's held messages keep growing  nobody moderates it
``expired_tokens_growing`` expired tokens keep growing          the clean-up task isn't running
``workflows_growing``      a workflow step keeps growing        subscriptions are stuck
``bounce_spike``           a list's bouncing members jump       mail isn't being delivered
========================== ==================================== ================================

The first two are evaluated on every scrape. The others are trend alerts over a site's successful scrapes,
where a missing sample is treated as 0, because a labelled count of 0 is never emitted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.operators.history import (
    SCRAPE_KEY,
    SERIES_KEY,
    good_samples,
    get_successful_scrapes,
    deduplicate_samples,
)
from listpulse.operators.skew import spread_join

ALERT_SCHEMA = (
    "site string, snapshot_ts timestamp_ntz, alert string, series string, value double"
)

ZERO = "zero"
POSITIVE = "positive"
GROWTH = "growth"
SPIKE = "spike"


@dataclass(frozen=True)
class AlertRule:
    """An alert rule that applies the condition ``test`` to each series of ``metric`` ending in ``suffix``."""

    alert: str
    metric: str
    test: str
    suffix: str = ""

    @property
    def follows_trend(self) -> bool:
        """Whether the rule compares a data point with previous ones."""
        return self.test in (GROWTH, SPIKE)

    def watches(self) -> Column:
        """Return a predicate for the samples that this rule applies to."""
        matches_metric = F.col("metric") == self.metric
        return (
            matches_metric & F.col("series").endswith(self.suffix)
            if self.suffix
            else matches_metric
        )


COLLECTION_DOWN = AlertRule("collection_down", "exporter_up", ZERO)
LIST_EMERGENCY = AlertRule("list_emergency", "lists_emergency_total", POSITIVE)
HELD_QUEUE_GROWING = AlertRule(
    "held_queue_growing", "pending_requests_total", GROWTH, 'type="held_message"'
)
EXPIRED_TOKENS_GROWING = AlertRule(
    "expired_tokens_growing", "pending_tokens_expired_total", GROWTH
)
WORKFLOWS_GROWING = AlertRule("workflows_growing", "workflow_states_total", GROWTH)
BOUNCE_SPIKE = AlertRule("bounce_spike", "bouncing_members_total", SPIKE)

RULES = (
    COLLECTION_DOWN,
    LIST_EMERGENCY,
    HELD_QUEUE_GROWING,
    EXPIRED_TOKENS_GROWING,
    WORKFLOWS_GROWING,
    BOUNCE_SPIKE,
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for growth and spike detection.

    Args:
        growth_steps: the number of consecutive strict increases that counts as growth.
        spike_points: the number of previous points whose mean is the spike baseline.
        spike_factor: a spike must be at least this multiple of the baseline.
        spike_margin: a spike must also exceed the baseline by at least this amount.
    """

    growth_steps: int = 2
    spike_points: int = 3
    spike_factor: float = 2.0
    spike_margin: float = 2.0

    def __post_init__(self):
        if min(self.growth_steps, self.spike_points) < 1 or self.spike_margin <= 0:
            raise ValueError(
                "growth_steps, spike_points and spike_margin must be positive"
            )

    @property
    def lookback(self) -> int:
        """The maximum number of previous successful scrapes that an alert can depend on."""
        return max(self.growth_steps, self.spike_points)


DEFAULT_THRESHOLDS = Thresholds()


def matches_any_rule(rules: Collection[AlertRule] = RULES) -> Column:
    """Return a predicate for the samples that at least one of the rules applies to."""
    return reduce(or_, [rule.watches() for rule in rules])


def evaluate(
    raw_samples: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Collection[AlertRule] = RULES,
) -> DataFrame:
    """Return one row per site, scrape, alert and series that fires, with the series' value at that scrape."""
    alert_dfs = []
    if level_rules := [rule for rule in rules if not rule.follows_trend]:
        alert_dfs.append(
            _evaluate_rules(
                deduplicate_samples(raw_samples.filter(matches_any_rule(level_rules))),
                level_rules,
                thresholds,
            )
        )
    if trend_rules := [rule for rule in rules if rule.follows_trend]:
        alert_dfs.append(
            _evaluate_rules(
                _get_trend_points(
                    raw_samples, matches_any_rule(trend_rules), thresholds.lookback
                ),
                trend_rules,
                thresholds,
            )
        )
    return union_all(alert_dfs)


def evaluate_snapshots(
    snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Like :func:`evaluate`, for the snapshot history of a single server, which has no ``site`` column."""
    raw_samples = snapshots.withColumns(
        {"site": F.lit(""), "received_at": F.col("snapshot_ts")}
    )
    return evaluate(raw_samples, thresholds).drop("site")


def build_incidents(
    raw_samples: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Collection[AlertRule] = RULES,
) -> DataFrame:
    """Group firings at consecutive scrapes into incidents with a start time, end time and peak value.

    Trend alerts consider only successful scrapes; the other alerts consider all scrapes. An incident is
    ``ongoing`` if it includes the site's latest such scrape.
    """
    site_window = Window.partitionBy("site")
    all_scrapes = (
        raw_samples.select(SCRAPE_KEY)
        .distinct()
        .withColumns(
            {
                "ordinal": F.row_number().over(site_window.orderBy("snapshot_ts")),
                "scrapes": F.count("*").over(site_window),
            }
        )
    )
    timelines = union_all(
        [
            all_scrapes.withColumn("trend", F.lit(False)),
            get_successful_scrapes(raw_samples).withColumn("trend", F.lit(True)),
        ]
    )
    is_trend = F.col("alert").isin([rule.alert for rule in rules if rule.follows_trend])
    firings = evaluate(raw_samples, thresholds, rules).withColumn("trend", is_trend)

    alert_key = ["site", "alert", "series"]
    island_id = F.col("ordinal") - F.row_number().over(
        Window.partitionBy(*alert_key).orderBy("ordinal")
    )
    return (
        spread_join(firings, timelines, [*SCRAPE_KEY, "trend"])
        .withColumn("episode", island_id)
        .groupBy(*alert_key, "episode")
        .agg(
            F.min("snapshot_ts").alias("started_at"),
            F.max("snapshot_ts").alias("ended_at"),
            F.count("*").alias("firings"),
            F.max("value").alias("peak_value"),
            F.bool_or(F.col("ordinal") == F.col("scrapes")).alias("ongoing"),
        )
        .drop("episode")
    )


def _get_trend_points(
    raw_samples: DataFrame, predicate: Column, lookback: int
) -> DataFrame:
    """Return the points that could fire, with the lagged values ``before_1`` to ``before_<lookback>``.

    Series are not densified to one row per scrape. Lagged values are looked up by ordinal and default
    to 0 when missing. A missing point can itself only fire shortly after a negative value, so only
    those points are filled in as zero-valued rows.
    """
    # Sort by a hash first to avoid comparing long strings that mostly share a prefix.
    series_window = Window.partitionBy("series_hash", *SERIES_KEY).orderBy("ordinal")
    samples = good_samples(
        raw_samples, predicate, get_successful_scrapes(raw_samples, upcoming=lookback)
    )
    samples = samples.withColumn("series_hash", F.xxhash64(*SERIES_KEY))

    gap_length = F.least(
        F.lead("ordinal").over(series_window) - F.col("ordinal") - 1, F.lit(lookback)
    )
    has_recent_negative = (
        F.min("value").over(series_window.rangeBetween(1 - lookback, 0)) < 0
    )
    zero_fill_times = F.slice(
        "upcoming", 1, F.when(has_recent_negative, gap_length).otherwise(0)
    )
    points = (
        samples.withColumn(
            "times", F.array_prepend(zero_fill_times, F.col("snapshot_ts"))
        )
        .select(
            "series_hash",
            *SERIES_KEY,
            "ordinal",
            "value",
            F.posexplode("times").alias("step", "snapshot_ts"),
        )
        .withColumn("ordinal", F.col("ordinal") + F.col("step"))
        .withColumn("value", F.when(F.col("step") == 0, F.col("value")).otherwise(0.0))
    )
    lagged_values = {
        lag: F.max("value").over(series_window.rangeBetween(-lag, -lag))
        for lag in range(1, lookback + 1)
    }
    return points.withColumns(
        {
            f"before_{lag}": F.coalesce(value, F.lit(0.0))
            for lag, value in lagged_values.items()
        }
    )


def _evaluate_rules(
    points: DataFrame, rules: Collection[AlertRule], thresholds: Thresholds
) -> DataFrame:
    alert_exprs = [
        F.when(rule.watches() & _alert_condition(rule.test, thresholds), rule.alert)
        for rule in rules
    ]
    candidates = points.select(
        *SCRAPE_KEY, F.explode(F.array(*alert_exprs)).alias("alert"), "series", "value"
    )
    return candidates.filter(F.isnotnull("alert"))


def _alert_condition(condition_type: str, thresholds: Thresholds) -> Column:
    value = F.col("value")
    if condition_type == ZERO:
        return value == 0
    if condition_type == POSITIVE:
        return value > 0

    num_lags = {GROWTH: thresholds.growth_steps, SPIKE: thresholds.spike_points}[
        condition_type
    ]
    has_enough_history = F.col("ordinal") > num_lags
    lagged_values = [F.col(f"before_{lag}") for lag in range(1, num_lags + 1)]
    if condition_type == GROWTH:
        return reduce(
            and_,
            [newer > older for newer, older in pairwise([value, *lagged_values])],
            has_enough_history,
        )

    # Compare sums instead of means, so that rounding in a division cannot affect an exact tie.
    total = reduce(add, lagged_values)
    scaled = value * num_lags
    is_spike = (scaled >= total * thresholds.spike_factor) & (
        scaled >= total + num_lags * thresholds.spike_margin
    )
    return has_enough_history & is_spike
