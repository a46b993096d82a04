"""Test exact deduplication against a brute-force reference implementation."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from listpulse.llm.corpus import select_kept_documents
from listpulse.llm.exact_dedup import ExactDeduplicator, Snapshot
from listpulse.llm.fuse_filter import FuseFilter
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(-(2**63), 2**63, size)
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert (
        fuse_filter.may_contain(rng.integers(-(2**63), 2**63, 100_000)).mean() < 0.006
    )
    assert 8 * len(fuse_filter.fingerprints) < 9.6 * size + 1000


@pytest.mark.parametrize(("batches", "digest_bits"), [(2, 64), (3, 2)])
def test_matches_brute_force_regardless_of_batching_and_hash_collisions(
    spark, batches, digest_bits
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t b",
        "a\nb",
        "a b ",
        "A b",
        "a b",
        generate_prose(rng, 3000),
    ]
    rows = [
        (doc_id, rng.choice(texts) if doc_id % 4 else generate_prose(rng, 2))
        for doc_id in range(-20, 150)
    ]
    rows += [
        rows[0],
        rows[1],
        (None, "a b"),
        (7, "another text under a used id"),
        (2**63 - 1, "word"),
    ]
    decisions = ExactDeduplicator(digest_bits, shard_keys=5).deduplicate(
        documents(spark, rows), batches
    )
    assert_rows_equal(decisions.drop("text_key"), brute_force(rows))


@pytest.mark.parametrize(
    ("least", "batches"), [(2**60 + 129, 1), (2**60 + 129, 2), (-(2**60) - 127, 3)]
)
def test_preserves_ids_beyond_double_precision(spark, least, batches):
    rows = [
        (least, "alone"),
        (None, "no id"),
        *((least + offset, f"text {offset % 200}") for offset in range(1, 600)),
    ]
    docs = documents(spark, rows)
    expected = brute_force(rows)
    decisions = ExactDeduplicator().deduplicate(docs, batches)
    assert_rows_equal(decisions.drop("text_key"), expected)
    assert_rows_equal(
        select_kept_documents(docs, decisions).select("doc_id"),
        [(least + offset,) for offset in range(201)],
    )


def test_stored_snapshot_takes_precedence_over_lower_ids(spark, output):
    old_docs = documents(spark, [(10, "seen before"), (11, "seen  before")])
    new_docs = documents(
        spark,
        [(1, "seen\nbefore"), (2, "fresh"), (3, "fresh"), (4, "alone"), (4, "alone")],
    )
    ExactDeduplicator().ingest(old_docs)[1].write(output)
    decisions, new_snapshot = ExactDeduplicator().ingest(
        new_docs, [Snapshot.read(output, old_docs)]
    )
    assert_rows_equal(
        decisions.select("doc_id", "keep_id"), [(1, 10), (2, 2), (3, 2), (4, 4)]
    )
    assert_rows_equal(new_snapshot.entries.select("keep_id"), [(2,), (4,)])
    kept_docs = select_kept_documents(new_docs, decisions)
    assert kept_docs.columns == new_docs.columns
    assert_rows_equal(
        kept_docs.select("doc_id", "text", "kept"),
        [(2, "fresh", "other"), (4, "alone", "other")],
    )


def test_deduplicates_whitespace_variants_with_same_id(spark):
    decisions = ExactDeduplicator().deduplicate(
        documents(spark, [(1, "a b"), (1, "a  b")]), batches=1
    )
    assert_rows_equal(
        decisions.select("keep_id", "group_size", "kept"), [(1, 2, True), (1, 2, False)]
    )


def test_empty_input_returns_empty_result(spark):
    assert ExactDeduplicator().deduplicate(documents(spark, [])).isEmpty()
