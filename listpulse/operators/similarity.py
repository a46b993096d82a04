"""Find lists with similar audiences by Jaccard similarity (intersection over union of their subscribers).

To avoid an all-pairs comparison, lists with identical audiences are deduplicated and candidate pairs
come from one of two filters:

* The *prefix filter* has no false negatives (Bayardo et al., "Scaling Up All Pairs Similarity Search",
  2007). With subscribers ordered by ascending frequency, two similar lists must share a subscriber in
  their prefixes, so a subscriber on many lists rarely generates a candidate.
* *MinHash* LSH puts similar lists in the same bucket with high probability, at a cost per list that
  doesn't depend on how much lists overlap.

Input is always distinct pairs of ``list_id`` and ``email``. In a candidate pair, ``a`` is the smaller list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.operators.audiences import pack_audiences, explode_packs
from listpulse.operators.components import connected_components
from listpulse.operators.overlap import PAIR_KEY, rename_for_side
from listpulse.operators.skew import spread_join, tiled_join
from listpulse.workspace import materialize

# Tolerance for pruning bounds, so that floating-point error does not drop pairs exactly at the threshold.
_EPSILON = 1e-9

# Prefixes are extended beyond their minimum length by this fraction of the list size. A similar pair must
# then share many prefix entries, which prunes large lists that share a few subscribers by chance.
_PREFIX_SURPLUS = 0.1

_HASHES_PER_BAND = 3


def cluster_similar_lists(
    subscribed: DataFrame, threshold: float = 0.5, max_prefix_frequency: int = 16
) -> DataFrame:
    """Cluster lists into the exact connected components of the pairs with similarity ``threshold`` or more.

    Returns ``list_id``, ``family`` (the smallest id in the cluster) and ``family_size``.

    A cluster needs only enough edges to stay connected, so duplicates are not compared pairwise. Lists
    with identical audiences are reduced to one representative. If a subscriber still appears in more than
    ``max_prefix_frequency`` short prefixes, the affected lists are pre-clustered with MinHash and pairs
    within a cluster are skipped. This keeps the counting linear in the number of subscriptions without
    changing the result.
    """
    packs, num_partitions = pack_audiences(subscribed)
    profiles = materialize(
        _profile_all_lists(packs, num_partitions, threshold), "audience-profiles"
    )
    canonical_ids = profiles.groupBy("fingerprint").agg(F.min("list_id").alias("twin"))
    lists = materialize(
        spread_join(profiles, canonical_ids, "fingerprint").drop("fingerprint"),
        "audience-profiles",
    )

    # Replace ``list_id`` with a numeric surrogate key, which is much cheaper to join; ``twin`` keeps the original id.
    representatives = lists.filter(F.col("list_id") == F.col("twin")).withColumn(
        "list_id", F.monotonically_increasing_id()
    )
    representatives = materialize(representatives, "audience-profiles")
    profiled_packs = spread_join(
        packs.withColumnRenamed("list_id", "twin"), representatives, "twin"
    ).drop("twin")
    profiled_packs = materialize(profiled_packs, "audiences", compression="zstd")
    packs = profiled_packs.select(packs.columns)
    prefixes = _extract_prefix_entries(profiled_packs)

    clusters = _cluster_near_duplicates(
        packs, prefixes, threshold, max_prefix_frequency
    )
    edges = _verify_candidates(
        _prefix_candidate_pairs(prefixes, threshold, clusters), packs, threshold
    ).select(PAIR_KEY)
    if clusters is not None:
        edges = edges.union(clusters)
    for side in "ab":
        edges = spread_join(
            edges,
            rename_for_side(representatives.select("list_id", "twin"), side, "twin"),
            f"list_{side}",
        )
    list_id_edges = (
        edges.select("twin_a", "twin_b")
        .union(lists.select("list_id", "twin"))
        .toDF(*PAIR_KEY)
    )

    components = connected_components(list_id_edges, *PAIR_KEY).withColumnRenamed(
        "node", "list_id"
    )
    assignments = lists.join(components, "list_id", "left").select(
        "list_id", F.coalesce("root", "list_id").alias("family")
    )
    cluster_sizes = assignments.groupBy("family").agg(F.count("*").alias("family_size"))
    return spread_join(assignments, cluster_sizes, "family").select(
        "list_id", "family", "family_size"
    )


def similar_lists(
    subscribed: DataFrame, threshold: float = 0.5, bands: int = 32, sample: int = 512
) -> DataFrame:
    """Find pairs of lists whose similarity ``estimate`` is ``threshold`` or more; ``list_a`` is the smaller id.

    MinHash misses a pair of similarity s with probability ``(1 - s ** 3) ** bands``: by default 1.4%
    at 0.5 and 0.04% at 0.6. Each candidate is one row regardless of list size, because similarity is estimated
    from a bottom-k sketch of each list's ``sample`` smallest subscriber hashes. The estimate is exact for lists
    up to that size, and otherwise has a standard error below ``0.5 / sqrt(sample)``, by default 0.022.
    """
    packs, _ = pack_audiences(subscribed, person=F.xxhash64("email"))
    profiles = (
        explode_packs(packs)
        .groupBy("list_id")
        .agg(
            F.array(
                *[F.bit_xor(F.xxhash64(F.lit(seed), "person")) for seed in (1, 2)]
            ).alias("fingerprint"),
            F.avg((F.col("reach") > 1).cast("int")).alias("elsewhere"),
        )
    )
    canonical_ids = profiles.groupBy("fingerprint").agg(
        F.min("list_id").alias("twin"), F.count("*").alias("copies")
    )
    lists = materialize(
        spread_join(profiles, canonical_ids, "fingerprint").drop("fingerprint"),
        "audience-profiles",
    )
    representatives = lists.filter(
        (F.col("list_id") == F.col("twin"))
        & (F.col("elsewhere") >= threshold - _EPSILON)
    )
    signatures = _minhash_signatures(explode_packs(packs), bands)
    sketches = materialize(
        representatives.select("list_id", "elsewhere").join(signatures, "list_id"),
        "sketches",
    )

    pairs = materialize(_lsh_candidate_pairs(sketches, threshold), "candidates")
    candidate_packs = _filter_to_lists(
        packs, pairs.select(F.explode(F.array(*PAIR_KEY)).alias("list_id"))
    )
    samples = materialize(_samples(candidate_packs, sample), "samples")
    for side in "ab":
        pairs = spread_join(
            pairs, rename_for_side(samples, side, "sample", "cut"), f"list_{side}"
        )
    similar_pairs = pairs.select(
        *PAIR_KEY, _estimate_jaccard().alias("estimate")
    ).filter(F.col("estimate") >= threshold)
    return _expand_duplicate_audiences(similar_pairs, lists)


def _samples(packs: DataFrame, sample_size: int) -> DataFrame:
    """Return each list's bottom-k ``sample``: its subscriber hashes below ``cut``, which is null if all of them fit."""
    smallest_hashes = F.sort_array(
        F.flatten(F.collect_list(F.slice(F.sort_array("people"), 1, sample_size + 1)))
    )
    return packs.groupBy("list_id").agg(
        F.slice(smallest_hashes, 1, sample_size).alias("sample"),
        F.get(smallest_hashes, sample_size).alias("cut"),
    )


def _estimate_jaccard() -> Column:
    """Estimate Jaccard similarity below the lower cutoff, where both samples are complete and so sample the union uniformly."""
    cutoff = F.least("cut_a", "cut_b")
    union_sample = F.filter(
        F.array_union("sample_a", "sample_b"),
        lambda value: cutoff.isNull() | (value < cutoff),
    )
    return F.size(F.array_intersect("sample_a", "sample_b")) / F.size(union_sample)


def _lsh_candidate_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share an LSH bucket, emitting each only from its first shared bucket to avoid duplicates.

    The smaller list of a similar pair must have a high fraction of subscribers who are also on other lists
    (``elsewhere``), so only such lists are used for side ``a``.
    """
    list_buckets = sketches.select("list_id", F.explode("buckets").alias("bucket"))
    collisions = spread_join(
        list_buckets,
        list_buckets.groupBy("bucket").count().filter(F.col("count") > 1),
        "bucket",
    )
    # Most buckets hold a single list, so filter those out before joining the sketches.
    bucketed_sketches = spread_join(collisions, sketches, "list_id")
    smaller_side = bucketed_sketches.filter(
        F.col("elsewhere") >= 2 * threshold / (1 + threshold) - _EPSILON
    )
    sides = [
        rename_for_side(df.drop("elsewhere"), side, "size", "buckets")
        for df, side in ((smaller_side, "a"), (bucketed_sketches, "b"))
    ]
    matches = tiled_join(*sides, ["bucket", "count"], F.col("count"), F.col("list_b"))
    is_first_shared_bucket = F.array_intersect("buckets_a", "buckets_b")[0] == F.col(
        "bucket"
    )
    return matches.filter(
        _passes_size_filter(threshold) & is_first_shared_bucket
    ).select(PAIR_KEY)


def _expand_duplicate_audiences(
    similar_pairs: DataFrame, lists: DataFrame
) -> DataFrame:
    """Expand each pair to all lists with the same two audiences, and add the pairs with identical audiences."""
    duplicate_groups = lists.filter(
        (F.col("list_id") == F.col("twin")) & (F.col("copies") > 1)
    )
    pairs = similar_pairs.union(
        duplicate_groups.select("twin", "twin", F.lit(1.0))
    ).toDF("twin_a", "twin_b", "estimate")
    lists_a, lists_b = (
        rename_for_side(
            lists.select("list_id", "twin", "copies"), side, "twin", "copies"
        )
        for side in "ab"
    )
    pairs = spread_join(
        spread_join(lists_a, pairs, "twin_a"),
        lists_b.drop("list_b").distinct(),
        "twin_b",
    )
    return (
        tiled_join(
            pairs, lists_b, ["twin_b", "copies_b"], F.col("copies_b"), F.col("list_b")
        )
        .filter(
            (F.col("twin_a") != F.col("twin_b")) | (F.col("list_a") < F.col("list_b"))
        )
        .select(
            F.least(*PAIR_KEY).alias("list_a"),
            F.greatest(*PAIR_KEY).alias("list_b"),
            "estimate",
        )
    )


def _frequency_rank() -> Column:
    """Return a coarse rank of the subscriber by ascending frequency.

    There are only a few thousand distinct ranks, so a list's prefix can be computed from a small
    histogram instead of sorting the subscribers of a very large list in one task.
    """
    return F.floor(4 * F.log2("reach")) * 64 + F.pmod(F.xxhash64("person"), F.lit(64))


def _profile_all_lists(
    packs: DataFrame, num_partitions: int, threshold: float
) -> DataFrame:
    """Profile single-pack lists within their partition. For larger lists, only the histograms are shuffled."""
    single_pack_lists = packs.filter("whole").repartition(num_partitions, "list_id")
    return union_all(
        _build_list_profiles(df, threshold)
        for df in (single_pack_lists, packs.filter(~F.col("whole")))
    )


def _build_list_profiles(packs: DataFrame, threshold: float) -> DataFrame:
    """Return each list's ``size``, a 128-bit ``fingerprint`` of its audience, and its two prefixes.

    A list uses the ``short`` prefix against larger lists and the ``long`` one against smaller ones.
    A prefix is defined by its last frequency rank (``cut``) and the number of subscribers after it (``rest``).
    """
    hashes = {f"hash_{seed}": F.xxhash64(F.lit(seed), "person") for seed in (1, 2)}
    list_window = Window.partitionBy("list_id")
    aggregations = [
        F.count("*").alias("count"),
        *[F.bit_xor(hash_expr).alias(name) for name, hash_expr in hashes.items()],
    ]
    histogram = (
        explode_packs(packs)
        .groupBy("list_id", _frequency_rank().alias("grade"))
        .agg(*aggregations)
        .withColumn(
            "before", F.sum("count").over(list_window.orderBy("grade")) - F.col("count")
        )
        .withColumn("size", F.sum("count").over(list_window))
    )
    prefix_bounds = []
    for prefix, min_overlap_ratio in (
        ("short", 2 * threshold / (1 + threshold)),
        ("long", threshold),
    ):
        in_prefix = F.col("before") <= F.col("size") * (
            1 - min_overlap_ratio + _PREFIX_SURPLUS
        )
        prefix_bounds.append(
            F.max(F.when(in_prefix, F.col("grade"))).alias(f"{prefix}_cut")
        )
        prefix_bounds.append(
            F.sum(F.when(in_prefix, 0).otherwise(F.col("count"))).alias(
                f"{prefix}_rest"
            )
        )
    fingerprint = F.array(*[F.bit_xor(name) for name in hashes])
    return histogram.groupBy("list_id", "size").agg(
        fingerprint.alias("fingerprint"), *prefix_bounds
    )


def _extract_prefix_entries(profiled_packs: DataFrame) -> DataFrame:
    """Return the long-prefix entries of subscribers on multiple lists; ``in_short`` flags the short prefix."""
    return (
        explode_packs(profiled_packs)
        .filter((F.col("reach") > 1) & (_frequency_rank() <= F.col("long_cut")))
        .withColumn("in_short", _frequency_rank() <= F.col("short_cut"))
    )


def _prefix_candidate_pairs(
    prefixes: DataFrame, threshold: float, clusters: DataFrame | None = None
) -> DataFrame:
    """Return the pairs that could reach ``threshold``, except those within one of the ``clusters``."""
    join_keys = ["person", "reach"]
    frequency = F.col("reach")
    common_columns = [*join_keys, "list_id", "size"]
    smaller_side = rename_for_side(
        prefixes.filter("in_short").select(*common_columns, "short_cut", "short_rest"),
        "a",
        "size",
    )
    larger_side = rename_for_side(
        prefixes.select(*common_columns, "long_cut", "long_rest"), "b", "size"
    )
    if clusters is None:
        matches = tiled_join(
            smaller_side, larger_side, join_keys, frequency, F.col("list_b")
        )
    else:
        smaller_side = _with_cluster_id(smaller_side, clusters, "a")
        larger_side = _with_cluster_id(larger_side, clusters, "b")
        cluster_matches = tiled_join(
            smaller_side,
            larger_side.select(*join_keys, "clique_b").distinct(),
            join_keys,
            frequency,
            F.col("clique_b"),
        )
        matches = spread_join(
            cluster_matches.filter(F.col("clique_a") != F.col("clique_b")),
            larger_side,
            [*join_keys, "clique_b"],
        )

    # The overlap is exact up to the lower of the two cutoffs; as an upper bound, assume the whole suffix is shared.
    suffix_size = F.when(
        F.col("short_cut") <= F.col("long_cut"), F.col("short_rest")
    ).otherwise(F.col("long_rest"))
    min_overlap = (F.col("size_a") + F.col("size_b")) * (
        threshold / (1 + threshold) - _EPSILON
    )
    return (
        matches.filter(_passes_size_filter(threshold))
        .groupBy(*PAIR_KEY, "size_a", "size_b")
        .agg((F.count("*") + F.max(suffix_size)).alias("at_most"))
        .filter(F.col("at_most") >= min_overlap)
        .drop("at_most")
    )


def _cluster_near_duplicates(
    packs: DataFrame, prefixes: DataFrame, threshold: float, max_prefix_frequency: int
) -> DataFrame | None:
    """Cluster near-duplicate lists at linear cost by comparing each only with the smallest list in each of its buckets.

    Returns the connected components, or None if no subscriber is in more than ``max_prefix_frequency`` short prefixes.
    """
    frequent_entries = prefixes.filter(F.col("reach") > max_prefix_frequency)
    hot_keys = (
        frequent_entries.filter("in_short")
        .groupBy("person")
        .count()
        .filter(F.col("count") > max_prefix_frequency)
    )
    if hot_keys.isEmpty():
        return None
    affected_packs = _filter_to_lists(
        packs, spread_join(frequent_entries, hot_keys, "person", "left_semi")
    )
    buckets = _explode_buckets(
        materialize(
            _minhash_signatures(explode_packs(affected_packs), bands=8), "signatures"
        )
    )
    smallest_list = F.min(F.struct("size", "list_id")).alias("smallest")
    representatives = (
        buckets.groupBy("bucket").agg(smallest_list).select("bucket", "smallest.*")
    )
    matches = spread_join(
        rename_for_side(buckets, "b", "size"),
        rename_for_side(representatives, "a", "size"),
        "bucket",
    )
    candidates = (
        matches.filter(_passes_size_filter(threshold))
        .select(*PAIR_KEY, "size_a", "size_b")
        .distinct()
    )
    return connected_components(
        _verify_candidates(candidates, packs, threshold), *PAIR_KEY
    )


def _with_cluster_id(df: DataFrame, clusters: DataFrame, side: str) -> DataFrame:
    list_column = f"list_{side}"
    cluster_column = f"clique_{side}"
    joined = spread_join(
        df, clusters.toDF(list_column, cluster_column), list_column, "left"
    )
    return joined.withColumn(cluster_column, F.coalesce(cluster_column, list_column))


def _minhash_signatures(entries: DataFrame, bands: int) -> DataFrame:
    """Return each list's ``size`` and its LSH ``buckets``, one per MinHash band."""
    bucket_keys = []
    for band in range(bands):
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        min_hashes_sql = ", ".join(f"min(xxhash64({seed}, person))" for seed in seeds)
        bucket_keys.append(F.expr(f"xxhash64({min_hashes_sql})"))
    return entries.groupBy("list_id").agg(
        F.count("*").alias("size"), F.array(*bucket_keys).alias("buckets")
    )


def _explode_buckets(signatures: DataFrame) -> DataFrame:
    return signatures.select("list_id", "size", F.explode("buckets").alias("bucket"))


def _filter_to_lists(entries: DataFrame, list_ids: DataFrame) -> DataFrame:
    return spread_join(
        entries, list_ids.select("list_id").distinct(), "list_id", "left_semi"
    )


def _passes_size_filter(threshold: float) -> Column:
    """Return whether a pair is in canonical order (smaller list first) and its size ratio is at least ``threshold``."""
    is_ordered = (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("list_a") < F.col("list_b"))
    )
    return is_ordered & (F.col("size_a") >= F.col("size_b") * (threshold - _EPSILON))


def _verify_candidates(
    candidates: DataFrame, packs: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs whose exact similarity reaches ``threshold``, semi-joining the smaller list against the larger."""
    candidates = materialize(candidates, "candidates")
    candidate_ids = candidates.select(F.explode(F.array(*PAIR_KEY)).alias("list_id"))
    packs = materialize(
        _filter_to_lists(packs, candidate_ids),
        "candidate-audiences",
        compression="zstd",
    )
    probe_entries = explode_packs(
        spread_join(rename_for_side(packs, "a"), candidates, "list_a")
    )
    shared_count = F.count("*")
    return (
        probe_entries.join(
            rename_for_side(explode_packs(packs), "b"),
            ["list_b", "person"],
            "left_semi",
        )
        .groupBy(*PAIR_KEY, "size_a", "size_b")
        .agg(
            (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= threshold)
    )
