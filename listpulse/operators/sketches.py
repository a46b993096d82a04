"""Approximate distinct subscriber counts from one HyperLogLog sketch per list.

Sketches merge without double counting, so any set of lists can be counted without rescanning the
memberships. With 2 ** 14 registers a sketch takes at most about 8 KB and has a typical relative error
of 0.8%; a small list takes a few bytes per subscriber.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.operators.filters import FilterSet
from listpulse.operators.hosts import get_list_hosts
from listpulse.operators.skew import spread_join
from listpulse.operators.subscribers import subscribed_memberships


def build_list_sketches(
    memberships: DataFrame, addresses: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Return a subscriber ``sketch`` with ``2 ** lg_config_k`` registers for each ``list_id``, including null."""
    sketch = F.hll_sketch_agg("email", lg_config_k)
    return (
        subscribed_memberships(memberships, addresses)
        .groupBy("list_id")
        .agg(sketch.alias("sketch"))
    )


def estimate_subscribers_by_filter(
    sketches: DataFrame, filters: FilterSet
) -> DataFrame:
    """Return an ``estimate`` of distinct subscribers per filter, using only the output of :func:`build_list_sketches`.

    Lists that match the same filters are merged first, so each list's sketch is read only once.
    """
    merged_sketches = (
        filters.mark(sketches)
        .groupBy(filters.words())
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    placeholder_row = sketches.sparkSession.range(1, numPartitions=1).select()
    return (
        filters.per_filter(union_all([merged_sketches, placeholder_row]))
        .groupBy(*filters.name_columns)
        .agg(_estimate_distinct_count(F.when(filters.passes(), F.col("sketch"))))
    )


def estimate_subscribers_by_domain(sketches: DataFrame, lists: DataFrame) -> DataFrame:
    """Return an ``estimate`` of distinct subscribers per mail host, omitting hosts with none."""
    return (
        spread_join(get_list_hosts(lists), sketches, "list_id")
        .groupBy("domain")
        .agg(_estimate_distinct_count(F.col("sketch")))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias("estimate")
