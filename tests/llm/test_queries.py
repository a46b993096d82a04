"""Tests for the built-in queries on the sample tables."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from listpulse.llm import queries, queries_sql
from listpulse.llm.__main__ import QUERIES, main
from listpulse.llm.secret_scan import BASE_RULES
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.llm.test_repeated_passages import brute_force
from tests.llm.test_secret_scan import expected_spans


def table(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "exact_duplicates", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir),
        getattr(queries_sql, name.upper()),
        medium_dir,
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (queries.quality_scores, "quality", [0.95, 0.99]),
        (queries.toxicity_scores, "toxic", [0.98, 0.9]),
    ],
)
def test_held_out_predictions_meet_minimum_recall(
    spark, large_dir, query, label, least_recalls
):
    scores = {row.doc_id: row for row in query(spark, large_dir).collect()}
    held_out_labels = [
        row
        for row in table(large_dir, f"SELECT doc_id, {label} FROM labels")
        if scores[row[0]].held_out
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    for target_class, min_recall in enumerate(least_recalls):
        recall = np.mean(
            [
                scores[doc_id].predicted == target_class
                for doc_id, true_label in held_out_labels
                if true_label == target_class
            ]
        )
        assert recall >= min_recall


def test_repeated_passages_match_brute_force(spark, small_dir):
    expected = brute_force(table(small_dir, "SELECT doc_id, text FROM documents"), 50)
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)


def test_main_texts_extracts_article_content(spark, medium_dir):
    expected = []
    for page_id, url, page_html in table(medium_dir, "FROM pages"):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, medium_dir), expected)


def test_secret_spans_match_regex_reference(spark, medium_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in table(medium_dir, "SELECT doc_id, text FROM documents"):
        base_spans = expected_spans(text, BASE_RULES)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(expected_spans(text))))
    assert_rows_equal(queries.secret_spans(spark, medium_dir), expected)


def test_dropout_segmentations_are_lossless(spark, small_dir):
    result_df = queries.dropout_segmentations(spark, small_dir).select(
        "doc_id", "lossless"
    )
    assert_rows_equal(result_df, table(small_dir, "SELECT doc_id, true FROM documents"))


def test_packed_pieces_have_valid_checksums_and_low_padding(
    spark, medium_dir, word_tokenizer
):
    doc_ids, texts = zip(*table(medium_dir, "SELECT doc_id, text FROM documents"))
    encodings = Tokenizer.from_file(word_tokenizer).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert all(
        zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.985 * 4096 * len({piece.sequence_id for piece in pieces})
    )


@pytest.mark.parametrize("name", [query.__name__ for query in QUERIES])
def test_cli_writes_no_rows_for_empty_tables(spark, small_dir, tmp_path, output, name):
    for filename in (
        "documents.parquet",
        "labels.parquet",
        "embeddings.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_table(f"{small_dir}/{filename}")[:0], tmp_path / filename
        )
    main([name, "--corpus", str(tmp_path), "--output", output], spark)
    assert spark.read.parquet(f"{output}/{name}").isEmpty()


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.repeated_passages, queries.nearest_vectors]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    rows_before = collect_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_before and collect_sorted_rows(result_df) == rows_before
