"""Distributed connected components for graphs of any size and topology.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and a path of n nodes takes about log n iterations.
A node's neighbours are only ever aggregated and joined. High-degree nodes (hubs) are detected while the
edges are materialized, and the next iteration salts their edges across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.operators.skew import hot_key_hashes, salted_join
from listpulse.workspace import cleaning_up, materialize_with_metrics


@cleaning_up(keep_last=True)
def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Nodes can be of any orderable type. Roots and isolated nodes are omitted because they are their own
    root, so left-join the result and coalesce ``root`` with the node itself.
    """
    oriented_edges = links.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("lower")
    )
    edges, metrics = _materialize_edges(
        oriented_edges.distinct().withColumn("moved", F.lit(True))
    )
    while metrics["moved"]:
        large_star_edges = large_star(edges, metrics["lower_hubs"])
        edges, metrics = _materialize_edges(
            small_star(large_star_edges, metrics["upper_hubs"])
        )
    return edges.select("node", F.col("lower").alias("root"))


def large_star(edges: DataFrame, hub_hashes: Sequence[int] | None = None) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return salted_join(
        edges, min_neighbours, "lower", salt="node", how="left", hot=hub_hashes
    ).select(
        "node",
        F.coalesce("least", "lower").alias("lower"),
        F.isnotnull("least").alias("moved"),
    )


def small_star(edges: DataFrame, hub_hashes: Sequence[int] | None = None) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's smallest neighbour."""
    deduplicated = (
        edges.groupBy("node", "lower").agg(F.bool_or("moved").alias("moved"))
        if hub_hashes
        else edges
    )
    is_non_min = F.col("lower") != F.col("least")
    return (
        salted_join(
            deduplicated, _min_neighbours(edges), "node", salt="lower", hot=hub_hashes
        )
        .groupBy(
            F.when(is_non_min, F.col("lower")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("lower"),
        )
        .agg(F.bool_or(F.col("moved") | is_non_min).alias("moved"))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    return materialize_with_metrics(
        edges,
        "edges",
        moved=F.count_if("moved"),
        lower_hubs=hot_key_hashes(edges, "lower"),
        upper_hubs=hot_key_hashes(edges, "node"),
    )
