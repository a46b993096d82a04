"""Reports on confirmation tokens and the subscription workflows that depend on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.functions.labels import label_text
from listpulse.functions.times import DAY, ceil_time, timestamp_ntz_literal
from listpulse.operators.skew import spread_join


def stuck_workflows(
    workflows: DataFrame, tokens: DataFrame, as_of: datetime
) -> DataFrame:
    """Count workflows by step and ``token_state``: pending, expired, no_expiry or missing.

    Only pending workflows can still complete. Duplicate tokens are resolved to their latest expiry.
    """
    expiries = tokens.groupBy("token").agg(
        F.max("expiration_date").alias("expiry"), F.lit(True).alias("found")
    )
    workflow_counts = workflows.groupBy(
        "token", label_text(F.col("step")).alias("step")
    ).count()
    token_state = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("expiry"), "no_expiry")
        .when(F.col("expiry") <= timestamp_ntz_literal(as_of), "expired")
        .otherwise("pending")
    )
    return (
        spread_join(workflow_counts, expiries, "token", "left")
        .groupBy("step", token_state.alias("token_state"))
        .agg(F.sum("count").alias("workflows"), F.min("expiry").alias("oldest_expiry"))
    )


def build_expiry_timeline(tokens: DataFrame) -> DataFrame:
    """Return ``newly_expired``, ``expired`` and ``pending`` token counts at each midnight with new expirations.

    The unpartitioned window processes at most one row per calendar day, regardless of the number of tokens.
    """
    daily_counts = (
        tokens.filter(F.isnotnull("expiration_date"))
        .groupBy(ceil_time(F.col("expiration_date"), DAY).alias("as_of"))
        .agg(F.count("*").alias("newly_expired"))
    )
    window = Window.orderBy("as_of")
    expired = F.sum("newly_expired").over(window)
    total = F.sum("newly_expired").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return daily_counts.withColumns({"expired": expired, "pending": total - expired})
