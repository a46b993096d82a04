"""Build a SparkSession with the configuration the jobs are tuned for.

The library works with any session, and its results do not depend on the session configuration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # AQE splits skewed join partitions at runtime; see listpulse.operators.skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A scrape generates more classes than the default codegen cache holds, so every scrape would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down building large query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with :data:`DEFAULT_SPARK_CONF` and ``conf_overrides``. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("listpulse").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
