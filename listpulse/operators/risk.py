"""Predict bounce risk to detect delivery problems in new memberships early.

The model uses three features available at subscription time: the mail provider, the list, and whether
the address is verified. Provider and list are target-encoded as an *effect*: the log-odds of the smoothed
bounce rate minus the overall log-odds. A logistic regression is then fitted on the two effects and the
flag. The effects are joined from lookup tables, so there are only four coefficients regardless of the
number of providers and lists.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions import emails
from listpulse.functions.times import timestamp_ntz_literal
from listpulse.operators.skew import salted_join, spread_join
from listpulse.operators.subscribers import is_member
from listpulse.workspace import materialize, materialize_with_metrics

FACTORS = ("provider", "list_id")


@dataclass(frozen=True)
class BounceRiskModel:
    """A fitted model: a ``base_risk``, an effect table per factor, and the feature weights."""

    base_risk: float
    effects: Mapping[str, DataFrame] = field(default_factory=dict)
    weights: Sequence[float] = ()

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a ``risk`` column from 0 to 1. Providers and lists unseen in training get an effect of zero."""
        if not self.weights:
            return examples.withColumn("risk", F.lit(self.base_risk))
        log_odds = _logit(self.base_risk) + sum(
            weight * feature
            for weight, feature in zip(self.weights, _feature_columns())
        )
        risk = 1 / (1 + F.exp(-log_odds))
        return _join_effects(examples, self.effects).select(
            *examples.columns, risk.alias("risk")
        )


def build_labeled_examples(
    memberships: DataFrame,
    addresses: DataFrame,
    holdout_start: datetime,
    max_address_weight: float = 20,
) -> DataFrame:
    """Return member-role memberships that have a bounce score, with their features and ``bouncing`` label.

    Rows whose address was registered at or after ``holdout_start`` are marked ``held_out``. ``weight``
    is 1, except that the total weight per address is capped at ``max_address_weight``, since an address
    on many lists would otherwise dominate training. Pass ``math.inf`` for uniform weights.
    """
    scored_members = memberships.filter(is_member() & F.isnotnull("bounce_score"))
    address_features = addresses.join(
        scored_members.groupBy(F.col("address_id").alias("id")).count(), "id"
    ).select(
        F.col("id").alias("address_id"),
        emails.provider(F.col("email")).alias("provider"),
        F.isnotnull("verified_on").alias("verified"),
        (F.col("registered_on") >= timestamp_ntz_literal(holdout_start))
        .eqNullSafe(True)
        .alias("held_out"),
        F.least(max_address_weight / F.col("count"), F.lit(1.0)).alias("weight"),
    )
    return salted_join(
        scored_members, address_features, "address_id", salt="id"
    ).select(
        F.col("id").alias("membership_id"),
        "address_id",
        *FACTORS,
        "verified",
        (F.col("bounce_score") > 0).alias("bouncing"),
        "held_out",
        "weight",
    )


def fit(
    training: DataFrame,
    smoothing: float = 10,
    num_folds: int = 5,
    grid_step: float = 0.1,
) -> BounceRiskModel:
    """Fit the bounce risk model. The predicted risk is constant unless both classes are present.

    Args:
        training: rows from :func:`build_labeled_examples`.
        smoothing: pseudo-count of examples at the overall bounce rate added to each provider and list.
        num_folds: number of folds, split by address, for out-of-fold target encoding. Without it, a
            small list would leak its own labels and inflate the weight of the list effect.
        grid_step: effects are rounded to multiples of this for the regression, so it iterates over a
            few thousand weighted rows regardless of training set size. Scoring uses the exact effects.
    """
    fold = F.pmod(F.xxhash64("address_id"), F.lit(num_folds)).alias("fold")
    label_counts = training.groupBy(fold, *FACTORS, "verified").agg(
        F.sum(F.when(F.col("bouncing"), F.col("weight")).otherwise(0)).alias("bounced"),
        F.sum(F.when(F.col("bouncing"), 0).otherwise(F.col("weight"))).alias(
            "delivered"
        ),
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in ("bounced", "delivered")}
    label_counts, totals = materialize_with_metrics(
        label_counts, "risk-cells", **sum_exprs
    )
    if not all(totals.values()):
        return BounceRiskModel(1.0 if totals["bounced"] else 0.0)
    overall_rate = totals["bounced"] / sum(totals.values())

    def compute_effect(factor: str, bounced: Column, delivered: Column) -> Column:
        odds = (bounced + smoothing * overall_rate) / (
            delivered + smoothing * (1 - overall_rate)
        )
        return (F.log(odds) - _logit(overall_rate)).alias(f"{factor}_effect")

    effects, out_of_fold_effects = {}, {}
    for factor in FACTORS:
        out_of_fold_counts = [
            F.sum(name).over(Window.partitionBy(factor)) - F.col(name)
            for name in sum_exprs
        ]
        fold_counts = label_counts.groupBy(factor, "fold").agg(*sum_exprs.values())
        out_of_fold_effects[factor] = fold_counts.select(
            factor, "fold", compute_effect(factor, *out_of_fold_counts)
        )
        effects[factor] = label_counts.groupBy(factor).agg(
            compute_effect(factor, *sum_exprs.values())
        )

    intercept, weights = _fit_logistic_regression(
        _join_effects(label_counts, out_of_fold_effects), grid_step
    )
    return BounceRiskModel(1 / (1 + math.exp(-intercept)), effects, weights)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the exact area under the ROC curve of ``risk``, or None unless both classes are present."""
    label_counts = predictions.groupBy(
        "risk", F.col("bouncing").cast("double").alias("label")
    ).count()
    if predictions.select("bouncing").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    ).evaluate(label_counts)


def _fit_logistic_regression(
    label_counts: DataFrame, grid_step: float
) -> tuple[float, list[float]]:
    """Return the intercept and the feature weights of the logistic regression."""
    weight_by_label = F.create_map(
        F.lit(1.0), F.col("bounced"), F.lit(0.0), F.col("delivered")
    )
    rounded_features = F.array(
        *[F.rint(feature / grid_step) * grid_step for feature in _feature_columns()]
    )
    grid = (
        label_counts.select(
            rounded_features.alias("effects"),
            F.explode(weight_by_label).alias("label", "weight"),
        )
        .filter(F.col("weight") > 0)
        .groupBy("effects", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    training = materialize(grid, "risk-grid").withColumn(
        "features", array_to_vector(F.col("effects"))
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        training
    )
    return model.intercept, model.coefficients.toArray().tolist()


def _join_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    for factor, effect_table in effects.items():
        df = spread_join(
            df, effect_table, effect_table.drop(f"{factor}_effect").columns, "left"
        )
    return df


def _feature_columns() -> list[Column]:
    return [
        *(F.zeroifnull(f"{factor}_effect") for factor in FACTORS),
        F.col("verified").cast("double"),
    ]


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
