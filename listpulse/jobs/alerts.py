"""Publish alerts for a fleet of servers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listpulse.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, evaluate
from listpulse.sinks.tables import publish


def publish_alerts(
    received_df: DataFrame, output: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Evaluate all six alert rules, overwrite ``<output>/alerts`` and return the stored table."""
    return publish(evaluate(received_df, thresholds), f"{output}/alerts")
