"""Group near-duplicate documents using similarity sketches, LSH banding and exact verification.

Two documents *match* if the Jaccard similarity of their shingle sets meets a threshold, and a group is
a connected component of the match graph. Documents with identical sets are deduplicated first. The rest
are hashed into *buckets*, one per distinct value of each sketch band. A bucket is never expanded into
all its pairs. Instead it is searched block by block, in two passes:

1. Each document proposes one likely match per block. This connects nearly every group.
2. In buckets that still contain several groups, every cross-group pair is checked. Large buckets are
   first pruned of documents that only share boilerplate and have too many unique shingles to match.

Checking a pair costs a few bit operations on parity bitmaps, a filter with no false negatives.
Every candidate pair is then verified against the words of the two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.llm.arrays import hash64, segment_ids, run_bounds
from listpulse.llm.batches import iter_chunks, iter_group_chunks, lists, pack_binary
from listpulse.llm.corpus import DOC_KEY_COLUMNS, with_text_key
from listpulse.llm.shingles import ShingleSets, folded, compute_overlap_sizes
from listpulse.operators.components import connected_components
from listpulse.operators.skew import (
    hot_key_hashes,
    salted_join,
    get_shuffle_partitions,
    spread_join,
)
from listpulse.workspace import cleaning_up, materialize, materialize_with_metrics

_NODE_SCHEMA = "struct<doc_id: long, text_key: long>"

# Up to this many blocks, comparing a bucket's blocks pairwise is cheaper than counting its shingles.
_LARGE_BUCKET_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        threshold: the minimum Jaccard similarity of a match. It is compared exactly, as a decimal fraction.
        shingle_words: the number of words per shingle.
        bands, band_bins: the sketch dimensions. A pair with similarity s shares no bucket with probability
            about ``(1 - s ** band_bins) ** bands``: by default 5e-6 at 0.8, and 6e-9 at 0.85.
        block_rows: the approximate number of bucket members per block. It doesn't affect the result.
        seed: the seed for the hash functions.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_bins: int = 6
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_bins, self.block_rows) < 1:
            raise ValueError(
                "shingle_words, bands, band_bins and block_rows must be positive"
            )

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether ``intersection / union`` meets the threshold."""
        min_ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * min_ratio.denominator >= union * min_ratio.numerator


@cleaning_up(keep_last=True)
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` for every document.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept.
    Texts are never truncated. A text that is null or has no words matches nothing. Duplicate rows count as
    one document, rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    raw_sketches = with_text_key(docs).mapInArrow(
        partial(_sketch_batches, similarity),
        "doc_id long, text_key long, n_shingles long, digest binary, buckets array<long>, parity binary",
    )
    sketches = materialize(
        raw_sketches.withColumn("node", F.struct(*DOC_KEY_COLUMNS)).drop(
            *DOC_KEY_COLUMNS
        ),
        "sketches",
    )
    canonical_map = materialize(_group_identical_sets(sketches), "twins")
    canonical_nodes = canonical_map.filter(F.col("node") == F.col("twin")).select(
        "node"
    )
    members = _get_bucket_members(sketches.join(canonical_nodes, "node", "left_semi"))
    candidates = sketches.join(members, "node", "left_semi").select(
        "node", "n_shingles", "parity"
    )
    texts = with_text_key(docs).select(F.struct(*DOC_KEY_COLUMNS).alias("node"), "text")
    candidates = materialize(
        candidates.distinct().join(texts, "node").dropDuplicates(["node"]), "candidates"
    )

    initial_pairs = _generate_candidate_pairs(
        _build_spanning_tiles(members, similarity),
        candidates,
        similarity,
        exhaustive=False,
    )
    roots = connected_components(
        _verify_candidate_pairs(initial_pairs, candidates, similarity),
        "node",
        "partner",
    )
    pruned_members = prune_isolated_documents(members, candidates, similarity)
    cross_group_pairs = _generate_candidate_pairs(
        _build_cross_group_tiles(pruned_members, roots, similarity),
        candidates,
        similarity,
        exhaustive=True,
    )
    cross_group_edges, metrics = materialize_with_metrics(
        _verify_candidate_pairs(cross_group_pairs, candidates, similarity),
        "bridges",
        links=F.count("*"),
    )
    if metrics["links"]:
        roots = connected_components(roots.union(cross_group_edges), "node", "root")

    with_roots = salted_join(
        canonical_map,
        roots.withColumnRenamed("node", "twin"),
        "twin",
        salt="node",
        how="left",
    )
    root = F.coalesce("root", "twin")
    groups = with_roots.select(
        "node.doc_id",
        "n_shingles",
        root["doc_id"].alias("component_id"),
        (root == F.col("node")).alias("kept"),
        "node.text_key",
    )
    return materialize(groups, "near-copies")


def prune_isolated_documents(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove from large buckets the documents that provably match no other document in a large bucket.

    A match must share at least the threshold fraction of each document's shingles, and shingles unique
    to one document cannot contribute.

    Args:
        members: one row per bucket and ``node``, with the bucket's ``size``.
        candidates: the ``text`` and ``n_shingles`` of each ``node``.
        similarity: the matching criteria.
    """
    is_large_bucket = F.col("size") > _LARGE_BUCKET_BLOCKS * similarity.block_rows
    if members.filter(is_large_bucket).isEmpty():
        return members
    large_bucket_docs = candidates.join(
        members.filter(is_large_bucket), "node", "left_semi"
    ).withColumn("owner", F.xxhash64("node"))
    unique_shingle_counts = (
        large_bucket_docs.select("owner", "text")
        .mapInArrow(partial(_explode_shingles, similarity), "owner long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("owner").alias("owner"))
        .filter(F.col("holders") == 1)
        .groupBy("owner")
        .count()
    )
    with_counts = candidates.select(
        "node", "n_shingles", F.xxhash64("node").alias("owner")
    ).join(unique_shingle_counts, "owner")
    isolated_docs = with_counts.filter(
        ~similarity.reached(F.col("n_shingles") - F.col("count"), F.col("n_shingles"))
    )
    return members.filter(~is_large_bucket).unionByName(
        members.filter(is_large_bucket).join(isolated_docs, "node", "left_anti")
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each document to its canonical node, ``twin``: the minimum with the same set, or itself if the set is empty."""
    shingle_sets = sketches.select("node", "n_shingles", "digest")
    canonical_nodes = (
        shingle_sets.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("twin"))
    )
    matched = salted_join(
        shingle_sets, canonical_nodes, "digest", salt="node", how="left"
    )
    return matched.select(
        "node", "n_shingles", F.coalesce("twin", "node").alias("twin")
    ).distinct()


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``pivot`` (the minimum id) for buckets with multiple documents.

    Near duplicates share most of their bands, so buckets with identical members are deduplicated.
    """
    assignments = (
        sketches.select("node", "buckets")
        .distinct()
        .select("node", F.explode("buckets").alias("bucket"))
    )
    bucket_aggs = [
        F.count("*").alias("size"),
        F.min("node.doc_id").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    ]
    shared_buckets = (
        assignments.groupBy("bucket").agg(*bucket_aggs).filter(F.col("size") > 1)
    )
    distinct_buckets = (
        shared_buckets.groupBy("size", "pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    return materialize(spread_join(assignments, distinct_buckets, "bucket"), "buckets")


def _build_spanning_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each bucket into blocks, replicating its pivot to all of them so their components can merge."""
    num_blocks = F.ceil(F.col("size") / similarity.block_rows)
    block_ids = F.when(
        F.col("node.doc_id") == F.col("pivot"), _index_sequence(num_blocks)
    ).otherwise(F.array(_block(num_blocks)))
    return members.withColumn("block", F.explode(block_ids)).select(
        F.xxhash64("bucket", "block").alias("tile"),
        "node",
        F.xxhash64("node").alias("group"),
        F.lit(0).alias("side"),
    )


def _build_cross_group_tiles(
    members: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles (pairs of blocks) for each bucket that contains multiple groups.

    The bucket's largest group gets separate blocks, numbered after the others and never paired with each
    other. ``side`` distinguishes the two blocks of a tile, and is 0 when a block is paired with itself.
    """
    grouped = members.join(roots, "node", "left").select(
        "bucket", "node", F.xxhash64(F.coalesce("root", "node")).alias("group")
    )
    grouped, metrics = materialize_with_metrics(
        grouped, "grouped", hot=hot_key_hashes(grouped, "bucket")
    )
    multi_group_buckets = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil(F.max("count") / similarity.block_rows).alias("largest_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / similarity.block_rows).alias(
                "other_blocks"
            ),
        )
        .filter(F.col("other_blocks") > 0)
    )
    in_largest = F.col("group") == F.col("largest")
    num_other_blocks = F.col("other_blocks")
    block_id = F.when(
        in_largest, num_other_blocks + _block(F.col("largest_blocks"))
    ).otherwise(_block(num_other_blocks))
    num_paired_blocks = F.when(in_largest, num_other_blocks).otherwise(
        num_other_blocks + F.col("largest_blocks")
    )
    return (
        salted_join(
            grouped, multi_group_buckets, "bucket", salt="node", hot=metrics["hot"]
        )
        .select(
            "bucket",
            "node",
            "group",
            block_id.alias("own"),
            F.explode(_index_sequence(num_paired_blocks)).alias("met"),
        )
        .select(
            F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias(
                "tile"
            ),
            "node",
            "group",
            F.signum(F.col("own") - F.col("met")).cast("int").alias("side"),
        )
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _generate_candidate_pairs(
    tiles: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    exhaustive: bool,
) -> DataFrame:
    """Return the distinct (``node``, ``partner``) pairs that pass the size and bitmap filters within each tile."""
    return (
        tiles.join(candidates.drop("text"), "node")
        .repartition(get_shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_search_tiles, similarity, exhaustive),
            f"node {_NODE_SCHEMA}, partner {_NODE_SCHEMA}",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    texts = candidates.select("node", "text")
    pairs, hot_keys = materialize_with_metrics(
        pairs,
        "pairs",
        node=hot_key_hashes(pairs, "node"),
        partner=hot_key_hashes(pairs, "partner"),
    )
    with_partner_text = salted_join(
        pairs,
        texts.toDF("partner", "partner_text"),
        "partner",
        salt="node",
        hot=hot_keys["partner"],
    )
    with_both_texts = salted_join(
        with_partner_text, texts, "node", salt="partner", hot=hot_keys["node"]
    )
    return with_both_texts.mapInArrow(
        partial(_verify_batches, similarity),
        f"node {_NODE_SCHEMA}, partner {_NODE_SCHEMA}",
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = similarity.bands
    band_bins = similarity.band_bins
    bin_keys = hash64(np.arange(bands * band_bins))
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        non_empty = shingle_sets.sizes() > 0
        sketches = shingle_sets.sketches(bands * band_bins, similarity.seed)[non_empty]
        buckets = (
            hash64(sketches ^ bin_keys)
            .reshape(-1, band_bins)
            .sum(axis=1)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "n_shingles": shingle_sets.sizes(),
                "digest": pack_binary(
                    shingle_sets.digests().ravel(), 2 * np.arange(len(chunk) + 1)
                ),
                "buckets": lists(buckets, bands * np.append(0, non_empty.cumsum())),
                "parity": pack_binary(*shingle_sets.parities()),
            }
        )


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        owner = chunk["owner"].take(segment_ids(shingle_sets.bounds))
        yield pa.record_batch(
            {"owner": owner, "shingle": shingle_sets.hashes.view(np.int64)}
        )


def _search_tiles(
    similarity: SimilarityConfig, exhaustive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_group_chunks(batches, "tile", "parity"):
        sizes, groups, sides = (
            chunk[name].to_numpy() for name in ("n_shingles", "group", "side")
        )
        parities = chunk["parity"].to_pylist()
        pair_indices = []
        for start, stop in pairwise(run_bounds(chunk["tile"].to_numpy()).tolist()):
            tile = slice(start, stop)
            pair_mask = (groups[tile, None] != groups[tile]) & (
                sides[tile, None] == -sides[tile]
            )
            candidate_mask = np.tril(
                _prune_pair_matrix(similarity, sizes[tile], parities[tile], pair_mask)
            )
            rows, cols = np.nonzero(candidate_mask)
            selected = slice(None) if exhaustive else run_bounds(rows)[:-1]
            pair_indices.append(start + np.stack([rows[selected], cols[selected]]))
        nodes, partners = np.hstack(pair_indices)
        yield pa.record_batch(
            {"node": chunk["node"].take(nodes), "partner": chunk["node"].take(partners)}
        )


def _prune_pair_matrix(
    similarity: SimilarityConfig,
    sizes: np.ndarray,
    parities: list[bytes],
    pair_mask: np.ndarray,
) -> np.ndarray:
    """Filter a symmetric pair mask to the pairs whose set sizes and parity bitmaps allow a match."""
    candidate_mask = pair_mask & similarity.reached(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    left, right = np.nonzero(np.tril(candidate_mask))
    widths = np.array([len(parity) // 8 for parity in parities])
    pair_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(pair_widths).tolist():
        bitmaps = np.stack(
            [folded(parity, width) for parity in parities if len(parity) >= 8 * width]
        )
        bitmap_index = np.cumsum(widths >= width) - 1
        pairs = np.flatnonzero(pair_widths == width)
        for pair_chunk in np.array_split(pairs, 1 + len(pairs) * width // 2**16):
            a, b = left[pair_chunk], right[pair_chunk]
            hamming_distance = np.bitwise_count(
                bitmaps[bitmap_index[a]] ^ bitmaps[bitmap_index[b]]
            ).sum(axis=1, dtype=np.int64)
            total_size = sizes[a] + sizes[b]
            candidate_mask[a, b] = candidate_mask[b, a] = similarity.reached(
                total_size - hamming_distance, total_size + hamming_distance
            )
    return candidate_mask


def _verify_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", 1 << 18):
        intersection, union = compute_overlap_sizes(
            chunk["text"], chunk["partner_text"], similarity.shingle_words
        )
        yield chunk.select(["node", "partner"]).filter(
            pa.array(similarity.reached(intersection, union))
        )
