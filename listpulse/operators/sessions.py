"""Sessionize time spans, starting a new session whenever the inactivity gap exceeds a limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_session_start(spans: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Add ``started_at``, the start of the session that each span belongs to.

    Spans run from ``first_seen`` to ``last_seen`` and may overlap. Spans exactly ``max_gap`` apart
    belong to the same session. All spans of a key are processed in one task, so pre-aggregate the
    events of a hot key into spans first.
    """
    window = Window.partitionBy(key).orderBy("first_seen")
    previous_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_max_end.isNull() | (
        F.col("first_seen") - previous_max_end > F.lit(max_gap)
    )
    with_boundaries = spans.withColumn(
        "started_at", F.when(is_new_session, F.col("first_seen"))
    )
    return with_boundaries.withColumn("started_at", F.max("started_at").over(window))
