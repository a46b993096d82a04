"""Skew-resistant joins and helpers for hot key detection and partition sizing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task can sort or aggregate this many rows of a few short strings within a few hundred MB of memory.
ROWS_PER_TASK = 500_000


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    join_tasks: int = 0,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. That does not hold in the most common
    case, a lookup that was just aggregated by the join key. Adding the key's hash to the join keys
    forces a dedicated shuffle on both sides. No broadcast hint is set: Spark still broadcasts the
    lookup when runtime statistics show that it is small.

    ``join_tasks`` sets a fixed partition count instead, for input whose hot keys are already salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = _cast_join_keys(lookup, rows, keys)
    # Hashes don't compress, so keep only the low 16 bits to limit the shuffle size.
    key_hash = F.xxhash64(*keys).bitwiseAND(0xFFFF)
    left, right = rows.withColumn("key_hash", key_hash), lookup.withColumn(
        "key_hash", key_hash
    )
    if join_tasks:
        left, right = (
            df.repartition(join_tasks, "key_hash", *keys) for df in (left, right)
        )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt: str,
    how: str = "inner",
    hot: Sequence[int] | None = None,
    join_tasks: int = 0,
) -> DataFrame:
    """Equi-join that detects the hot keys of ``rows`` up front and salts them across all partitions.

    The rows of a hot key are bucketed by the ``salt`` column, and its lookup rows are replicated to each
    bucket. Unlike :func:`spread_join`, this does not wait for a partition to become oversized, but it scans
    the key column twice, so use it when ``rows`` is a materialized table. If :func:`hot_key_hashes` was
    computed while writing that table, pass the result as ``hot`` to skip the first scan.
    ``join_tasks`` sets a fixed partition count; by default Spark chooses it.
    """
    if hot is None:
        hot = rows.agg(hot_key_hashes(rows, on, join_tasks)).first()[0]
    if not hot:
        return spread_join(rows, lookup, on, how, join_tasks)
    num_salts = F.when(
        F.xxhash64(on).isin(list(hot)), join_tasks or get_shuffle_partitions(rows)
    ).otherwise(1)
    salted = rows.withColumn("share", F.pmod(F.xxhash64(salt), num_salts))
    replicated = _cast_join_keys(lookup, rows, [on]).withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return spread_join(salted, replicated, [on, "share"], how, join_tasks).drop("share")


def hot_key_hashes(rows: DataFrame, key: str, tasks: int = 0) -> Column:
    """Return an aggregate expression for the hashes of the hot keys in ``rows``, including the null key.

    A key is hot if it holds at least one partition's fraction of the rows, clamped between 1/1000 and 1/50,
    so at most 1,000 hashes are returned. Pass ``tasks`` if it exceeds the session's shuffle partition count.
    """
    max_hot_keys = min(max(get_shuffle_partitions(rows), tasks, 50), 1000)
    top_k = F.expr(
        f"approx_top_k(xxhash64(`{key}`), {max_hot_keys}, {8 * max_hot_keys})"
    )
    return F.filter(top_k, lambda entry: entry["count"] * max_hot_keys >= F.count("*"))[
        "item"
    ]


def find_frequent_values(
    rows: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Find the values that make up at least ``share`` of a column's ``total`` non-null values.

    There are no false negatives, no value below ``share - tolerance`` is returned, and each row count
    ``estimate`` has an error of at most ``tolerance`` of the total. This runs in a single pass, and each
    task shuffles only a fixed-size sketch.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    # A frequent-items sketch never underestimates, and overestimates by at most 3.5 / num_counters of the total.
    num_counters = math.ceil(4 / tolerance)
    max_candidates = math.ceil(1 / (share - tolerance))
    top_k = F.expr(
        f"approx_top_k(`{column}`, {min(max_candidates, num_counters)}, {num_counters})"
    )
    return (
        rows.filter(F.isnotnull(column))
        .agg(top_k.alias("leaders"), F.count("*").alias("total"))
        .select(F.inline("leaders").alias(column, "estimate"), "total")
        .filter(F.col("estimate") / F.col("total") >= share)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_key: Column,
    salt: Column,
    tile: int = 128,
) -> DataFrame:
    """Many-to-many inner join that splits each large key into tiles (salt buckets) across partitions.

    AQE detects skew from a join's input size, so it misses small partitions that produce a large
    output. This join assigns the right rows of each key to tiles by ``salt`` and replicates every
    left row to each tile of its key.

    Args:
        left: the side that is replicated to every tile.
        right: the side that is split into tiles.
        on: the join keys.
        rows_per_key: approximate number of right rows with the key; it must be the same on both sides.
        salt: a column of ``right`` that varies between rows with the same key.
        tile: target number of right rows per tile.
    """
    num_partitions = get_shuffle_partitions(left)
    num_tiles = F.least(F.ceil(rows_per_key / tile), F.lit(4 * num_partitions))
    replicated = left.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    salted = right.withColumn("tile", F.pmod(F.xxhash64(salt), num_tiles))
    keys = [*on, "tile"]
    return (
        replicated.repartition(num_partitions, *keys)
        .join(salted.repartition(num_partitions, *keys), keys)
        .drop("tile")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Return a partition count that uses all cores with at most :data:`ROWS_PER_TASK` rows per partition.

    Spark sizes partitions by compressed bytes and never increases a shuffle's partition count, so tasks can
    run out of memory. If ``row_count`` is omitted the rows are counted, which is cheap for a materialized table.
    """
    min_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    return max(
        min_partitions,
        min(
            get_shuffle_partitions(rows),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def _cast_join_keys(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of ``lookup`` to their types in ``rows``.

    Equal numbers only have equal hashes if their types match. A value that fails the cast could not have matched.
    """
    target_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    casts = {
        key: F.col(key).try_cast(target_types[key])
        for key in keys
        if lookup_types[key] != target_types[key]
    }
    return lookup.withColumns(casts) if casts else lookup
