"""Exact subscriber overlap counts between pairs of lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.operators.audiences import pack_audiences, explode_packs
from listpulse.operators.skew import spread_join, tiled_join
from listpulse.workspace import materialize

PAIR_KEY = ["list_a", "list_b"]

# A list's signature: its hub bitmap OR-folded to a fixed width, and the number of bits lost to collisions.
_FOLD_COLUMNS = [f"fold_{index}" for index in range(7)]
_SIGNATURE_COLUMNS = [*_FOLD_COLUMNS, "hidden"]


def rename_for_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Rename ``list_id`` and ``columns`` for side ``a`` or ``b`` of a pair of lists."""
    return df.withColumnsRenamed(
        {"list_id": f"list_{side}", **{name: f"{name}_{side}" for name in columns}}
    )


def audience_overlap(
    subscribed: DataFrame, min_shared: int = 10, hub_reach: int = 32
) -> DataFrame:
    """Return every pair of lists with at least ``min_shared`` subscribers in common.

    ``subscribed`` holds distinct pairs of ``list_id`` and ``email``. The result has ``shared``, both
    lists' subscriber counts and their ``jaccard`` similarity.

    Candidate pairs are generated from shared subscribers, avoiding a cross join. A *hub*, a subscriber
    on more than ``hub_reach`` lists such as an archiver, would generate a huge number of pairs below the
    threshold. Each list therefore excludes its top ``min_shared - 1`` hubs from candidate generation and
    keeps a compact bitmap of all its hubs. Two bitmaps give an upper bound on the shared hubs, so a pair
    that cannot qualify is pruned in the task that generates it. Shared hubs are then counted exactly for
    the remaining pairs only.
    """
    packs, num_partitions = pack_audiences(subscribed)
    hub_entries = materialize(
        explode_packs(packs).filter(F.col("reach") > hub_reach).drop("whole"),
        "hub-entries",
    )
    bitmaps = _build_hub_bitmaps(hub_entries)
    sizes = packs.groupBy("list_id").agg(F.sum(F.size("people")).alias("subscribers"))
    lists = (
        sizes.filter(F.col("subscribers") >= min_shared)
        .join(_fold_bitmaps(bitmaps), "list_id", "left")
        .fillna(0)
    )
    indexed_lists = lists.filter(F.isnotnull("list_id")).withColumn(
        "number", F.monotonically_increasing_id()
    )
    lists = materialize(indexed_lists, "list-hubs")

    non_hub_entries = explode_packs(spread_join(packs, lists, "list_id")).filter(
        F.col("reach").between(2, hub_reach)
    )
    candidates = _count_non_hub_overlaps(
        non_hub_entries, num_partitions, min_shared
    ).unionByName(_find_hub_only_pairs(hub_entries, lists, min_shared))
    pairs = candidates.groupBy("number_a", "number_b").agg(
        F.sum("shared").alias("shared")
    )
    for side in "ab":
        pairs = spread_join(
            pairs,
            rename_for_side(lists, side, "number", "subscribers", *_SIGNATURE_COLUMNS),
            f"number_{side}",
        )
    pairs = pairs.filter(F.col("shared") + _shared_hubs_upper_bound() >= min_shared)

    size_a = F.col("subscribers_a")
    size_b = F.col("subscribers_b")
    is_ordered = F.col("list_a") < F.col("list_b")
    overlaps = _add_hub_overlaps(pairs, bitmaps).filter(F.col("shared") >= min_shared)
    return overlaps.select(
        F.least(*PAIR_KEY).alias("list_a"),
        F.greatest(*PAIR_KEY).alias("list_b"),
        "shared",
        F.when(is_ordered, size_a).otherwise(size_b).alias("subscribers_a"),
        F.when(is_ordered, size_b).otherwise(size_a).alias("subscribers_b"),
        (F.col("shared") / (size_a + size_b - F.col("shared"))).alias("jaccard"),
    )


def _count_non_hub_overlaps(
    entries: DataFrame, num_partitions: int, min_shared: int
) -> DataFrame:
    """Count ``shared`` non-hub subscribers for the pairs that could reach ``min_shared`` once hubs are added.

    Each entry gets an array with the numeric ids of the subscriber's larger lists. The arrays are
    repartitioned by list before they are exploded, so pairs are counted and pruned within a partition and
    the many below the threshold are never shuffled. A very large list receives little data, which limits skew.
    """
    hub_count = sum(map(F.bit_count, _FOLD_COLUMNS)) + F.col("hidden")
    # Coarse values compress well and are precise enough for ordering lists and pruning pairs.
    min_non_hub_overlap = F.greatest(min_shared - hub_count, F.lit(0)).alias("missing")
    ranked_entries = (
        entries.select(
            "person",
            F.floor(F.log2("subscribers")).alias("scale"),
            "number",
            min_non_hub_overlap,
        )
        .repartition(num_partitions, "person")
        .groupBy("person")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("scale", "number", "missing")), asc=False
            ).alias("lists")
        )
        .select(
            F.col("lists.number").alias("numbers"),
            F.posexplode("lists").alias("place", "own"),
        )
    )
    larger_list_ids = F.slice("numbers", 1, F.col("place"))
    return (
        ranked_entries.filter(F.col("place") > 0)
        .select(
            F.col("own.number").alias("number_a"),
            "own.missing",
            larger_list_ids.alias("larger"),
        )
        .repartition(num_partitions, "number_a")
        .withColumn("number_b", F.explode("larger"))
        .groupBy("number_a", "number_b", "missing")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("missing"))
        .drop("missing")
    )


def _find_hub_only_pairs(
    hub_entries: DataFrame, lists: DataFrame, min_shared: int
) -> DataFrame:
    """Return pairs that could qualify by hubs alone, ordered as in :func:`_count_non_hub_overlaps`, with ``shared`` 0."""
    # All lists rank hubs in the same order, so two that share enough hubs also share one that neither excludes.
    reach_window = Window.partitionBy("list_id").orderBy(F.desc("reach"), "person")
    top_hubs = hub_entries.withColumn("rank", F.row_number().over(reach_window)).filter(
        F.col("rank") < min_shared
    )
    remaining_hubs = spread_join(
        hub_entries.join(top_hubs, ["list_id", "person"], "left_anti"), lists, "list_id"
    )
    with_sort_key = remaining_hubs.withColumn(
        "order", F.struct(F.floor(F.log2("subscribers")).alias("scale"), "number")
    )
    sides = [
        rename_for_side(with_sort_key, side, "number", "order", *_SIGNATURE_COLUMNS)
        for side in "ab"
    ]
    return (
        tiled_join(*sides, ["person", "reach"], F.col("reach"), F.col("number_b"))
        .filter(
            (F.col("order_a") < F.col("order_b"))
            & (_shared_hubs_upper_bound() >= min_shared)
        )
        .select("number_a", "number_b", F.lit(0).alias("shared"))
    )


def _build_hub_bitmaps(hub_entries: DataFrame) -> DataFrame:
    """Assign each hub a bit position and return sparse bitmaps: the ``bits`` per list and non-zero 64-bit ``word``."""
    bit_positions = materialize(
        hub_entries.select("person")
        .distinct()
        .withColumn("bit", F.monotonically_increasing_id()),
        "hubs",
    )
    bit_mask = F.expr("shiftleft(1L, CAST(bit % 64 AS int))")
    grouped_by_word = spread_join(hub_entries, bit_positions, "person").groupBy(
        "list_id", F.shiftright("bit", 6).alias("word")
    )
    return materialize(
        grouped_by_word.agg(F.bit_or(bit_mask).alias("bits")), "hub-bitmaps"
    )


def _fold_bitmaps(bitmaps: DataFrame) -> DataFrame:
    bits_per_fold = [
        F.when(F.col("word") % len(_FOLD_COLUMNS) == index, F.col("bits")).otherwise(0)
        for index in range(len(_FOLD_COLUMNS))
    ]
    folded_words = [F.bit_or(bits) for bits in bits_per_fold]
    collision_count = F.sum(F.bit_count("bits")) - sum(map(F.bit_count, folded_words))
    return (
        bitmaps.groupBy("list_id")
        .agg(*folded_words, collision_count)
        .toDF("list_id", *_SIGNATURE_COLUMNS)
    )


def _shared_hubs_upper_bound() -> Column:
    shared_bit_count = sum(
        F.bit_count(F.col(f"{name}_a").bitwiseAND(F.col(f"{name}_b")))
        for name in _FOLD_COLUMNS
    )
    return shared_bit_count + F.least("hidden_a", "hidden_b")


def _add_hub_overlaps(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the number of common hubs to ``shared`` by intersecting the bitmaps one 64-bit word at a time."""
    with_bits_a = spread_join(
        pairs, rename_for_side(bitmaps, "a", "bits"), "list_a", "left"
    )
    joined = spread_join(
        with_bits_a, rename_for_side(bitmaps, "b", "bits"), ["list_b", "word"], "left"
    )
    shared_hub_count = F.zeroifnull(
        F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))))
    )
    return joined.groupBy(*PAIR_KEY, "subscribers_a", "subscribers_b").agg(
        (F.max("shared") + shared_hub_count).alias("shared")
    )
