"""Full scrapes of the warehouse copy of the database, using the active filter setting.

The scrape duration is written with the other samples but is non-deterministic, so only
:func:`scrape_duration_seconds` returns it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.jobs.scrape import export_text, publish_snapshot, scrape
from listpulse.operators import exposition
from listpulse.operators.families import DURATION
from listpulse.operators.filters import FilterSet
from listpulse.plans import DEFAULT_AS_OF
from listpulse.sources.warehouse import Warehouse
from listpulse.workspace import new_scratch_path


def snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run one scrape and publish all gauges and the health status as a single samples table."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "snapshot")
    samples_df = publish_snapshot(
        warehouse.database(), warehouse.filter_setting(), as_of, output
    )
    return samples_df.filter(F.col("metric") != DURATION.name)


def scrape_export_text(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    prefix: str = exposition.DEFAULT_PREFIX,
) -> DataFrame:
    """Run one scrape, write it in Prometheus text exposition format, and return the TYPE and sample lines."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "export")
    lines_df = export_text(
        warehouse.database(), warehouse.filter_setting(), as_of, output, prefix
    )
    is_stable_line = (F.col("kind") != exposition.HELP) & (
        F.col("metric") != DURATION.name
    )
    return lines_df.filter(is_stable_line).drop("metric")


def scrape_duration_seconds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a full scrape's duration and its count of other ``samples``. A failed scrape returns no rows."""
    warehouse = Warehouse(spark, data_dir)
    samples_df = scrape(
        warehouse.database(), FilterSet.parse(warehouse.filter_setting()), as_of
    ).samples()
    is_duration = F.col("metric") == DURATION.name
    return samples_df.agg(
        F.lit(DURATION.name).alias("metric"),
        F.lit("").alias("series"),
        F.count_if(~is_duration).alias("samples"),
        F.max(F.when(is_duration, F.col("value"))).alias("value"),
    ).filter(F.isnotnull("value"))
