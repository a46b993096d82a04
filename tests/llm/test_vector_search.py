"""Tests for top-k vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from listpulse.frames import create_literal_df
from listpulse.llm.vector_search import ApproximationFile, VectorIndex
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def brute_force(rows, k):
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id, query in valid_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in valid_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


def test_search_reads_few_full_precision_vectors():
    vectors = np.random.default_rng(0).normal(size=(5000, 32))
    ids = np.arange(len(vectors))
    results = ApproximationFile.build(ids, vectors, cell_bits=6).search(
        ids[:50], vectors[:50], k=10
    )
    for query_id, (neighbor_ids, _, num_vectors_read) in enumerate(results):
        scores = np.where(ids == query_id, -np.inf, vectors @ vectors[query_id])
        assert neighbor_ids.tolist() == np.argsort(-scores)[:10].tolist()
        assert num_vectors_read <= 160


@pytest.mark.parametrize(("value_type", "cell_bits"), [("long", 1), ("double", 6)])
def test_search_across_files_matches_brute_force(spark, value_type, cell_bits):
    values = np.random.default_rng(1).integers(-2, 3, (150, 4))
    rows = list(
        enumerate((values if value_type == "long" else values / 4).tolist(), start=-10)
    )
    rows += [
        rows[0],
        (200, None),
        (201, [1, None, 0, 0]),
        (None, [9, 9, 9, 9]),
        (202, [0] * 4),
        (203, []),
        (204, []),
    ]
    if value_type == "long":
        rows += [
            (205, [2**30 + 1, 1]),
            (206, [2**30 + 1, 2]),
            (207, [2**30 + 1, 3]),
            (208, [7] * 5000),
        ]
    else:
        rows += [(205, [math.nan, 0.0, 0.0, 0.0]), (206, [0.0, -math.inf, 0.0, 0.0])]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, f"vec_id long, embedding array<{value_type}>")
    )
    index = VectorIndex.build(vectors_df, cell_bits, file_values=130)
    assert_rows_equal(
        index.search(vectors_df, k=7, block_values=250), brute_force(rows, 7)
    )


def test_empty_index_returns_no_rows(spark):
    queries_df = create_literal_df(
        spark, [(1, [1.0])], "vec_id long, embedding array<float>"
    )
    assert VectorIndex.build(queries_df.limit(0)).search(queries_df, k=3).isEmpty()
