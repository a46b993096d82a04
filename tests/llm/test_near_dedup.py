"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.llm.near_dedup import (
    SimilarityConfig,
    near_duplicate_groups,
    prune_isolated_documents,
)
from listpulse.llm.shingles import ShingleSets, folded, compute_overlap_sizes
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force(rows, threshold_percent):
    sets = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if (
            roots[a] != roots[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b])
            >= threshold_percent * len(sets[a] | sets[b])
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sets
    ]


def apply_random_edits(rng, original_words, num_edits):
    edited_words = list(original_words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.random()}"
    return " ".join(edited_words)


def test_sketches_fill_all_bins_and_estimate_jaccard_similarity():
    base_words = [f"w{i}" for i in range(400)]
    texts = pa.array(["one", " ".join(base_words[:304]), " ".join(base_words[96:])])
    sketches = np.stack(
        [ShingleSets.of(texts, 5).sketches(240, seed) for seed in range(20)]
    )
    assert (sketches >> np.uint64(48) < 480).all()
    match_rates = (sketches[:, 1] == sketches[:, 2]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(204 / 396, abs=0.02)
        and match_rates.std() < 0.04
    )


def test_overlap_sizes_are_exact_and_parity_bitmaps_lower_bound_symmetric_difference():
    rng = random.Random(2)
    base_words = words(rng, 140)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "WORD",
        "a a a a",
        *(apply_random_edits(rng, base_words[n:], n % 3) for n in range(15)),
    ]
    pairs = list(combinations(range(len(texts)), 2))
    left, right = (pa.array([texts[pair[side]] for pair in pairs]) for side in (0, 1))
    data, bounds = ShingleSets.of(pa.array(texts), 5).parities()
    bitmaps = [part.tobytes() for part in np.split(data, bounds[1:-1])]
    for (a, b), intersection_size, union_size in zip(
        pairs, *compute_overlap_sizes(left, right, 5), strict=True
    ):
        shingles_a = shingles(texts[a])
        shingles_b = shingles(texts[b])
        assert (intersection_size, union_size) == (
            len(shingles_a & shingles_b),
            len(shingles_a | shingles_b),
        )
        width = min(len(bitmaps[a]), len(bitmaps[b])) // 8
        assert np.bitwise_count(
            folded(bitmaps[a], width) ^ folded(bitmaps[b], width)
        ).sum() <= len(shingles_a ^ shingles_b)


@pytest.mark.parametrize(("percent", "block_rows"), [(85, 3), (80, 512)])
def test_groups_match_brute_force(spark, percent, block_rows):
    rng = random.Random(percent)
    base_words = words(rng, 150)
    chain_words = words(rng, 400)
    long_doc_words = words(rng, 30_000)
    numbered_words = [f"n{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        apply_random_edits(rng, long_doc_words, 0),
        apply_random_edits(rng, long_doc_words, 300),
    ]
    texts += [apply_random_edits(rng, base_words, rng.randint(1, 3)) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[: percent + 4]),
        " ".join(numbered_words[-percent - 3 :]),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-5), (-5, texts[0]), (None, texts[1])]
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent / 100, block_rows=block_rows)
    )
    assert_rows_equal(groups_df.drop("text_key"), brute_force(rows, percent))


def test_different_texts_with_same_doc_id_are_grouped_separately(spark):
    groups_df = near_duplicate_groups(
        documents(spark, [(1, "this text"), (2, "this text"), (2, "that other")])
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id", "kept"),
        [(1, 1, True), (2, 1, False), (2, 2, True)],
    )


def test_large_group_avoids_all_pairs_comparison(spark):
    """Verifying all 18 million pairs in this group would take hours."""
    text_col = F.concat(F.lit(" ".join(words(random.Random(3), 60)) + " "), "id")
    groups_df = near_duplicate_groups(
        spark.range(6000).select(F.col("id").alias("doc_id"), text_col.alias("text"))
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 6000)])


def test_prunes_dissimilar_documents_sharing_only_boilerplate_from_large_buckets(spark):
    """The boilerplate has 80 shingles and document n adds n unique ones, so only n <= 20 can reach a similarity of 0.8."""
    boilerplate = [f"shared{i}" for i in range(84)]
    rows = [
        (n, " ".join(boilerplate + [f"own{n}-{i}" for i in range(n)]), 80 + n)
        for n in range(40)
    ]
    candidates_df = create_literal_df(
        spark, rows, "node long, text string, n_shingles long"
    )
    members_df = create_literal_df(
        spark, [*((n, 40) for n in range(40)), (38, 2), (39, 2)], "node long, size long"
    )
    remaining_df = prune_isolated_documents(
        members_df, candidates_df, SimilarityConfig(block_rows=2)
    )
    assert_rows_equal(remaining_df, [*((n, 40) for n in range(21)), (38, 2), (39, 2)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
