"""Tests for the pipeline stages, run individually and in sequence. The credential and spam text are synthetic."""

import pytest

import corpus_pipeline
from listpulse.frames import create_literal_df
from listpulse.workspace import materialize
from tests.compare import connect_duckdb
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, id_text_pairs):
    rows = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in id_text_pairs
    ]
    return with_conflicting_columns(create_literal_df(spark, rows, SCHEMA).coalesce(2))


def test_stages_filter_deduplicate_redact_and_pack_documents(spark, medium_dir):
    sql = """SELECT DISTINCT text FROM documents JOIN labels USING (doc_id)
             WHERE quality = 1 AND NOT regexp_matches(text, '[0-9]') AND n_chars > 2000 ORDER BY md5(text) LIMIT 3"""
    first, second, third = (
        text for text, in connect_duckdb(medium_dir).sql(sql).fetchall()
    )
    texts = [
        first,
        first.replace(" ", "  "),
        second,
        f"Changed {second}",
        "BUY!! " * 99,
        f"{third} token=abc123x",
    ]
    docs_df = corpus(spark, [*enumerate(texts), (0, first), (None, third)])
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, medium_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        doc_ids_per_stage.append(
            sorted((row.doc_id for row in output_df.collect()), key=str)
        )
        docs_df = output_df
    assert doc_ids_per_stage == [
        [0, 0, 1, 2, 3, 5, None],
        [0, 2, 3, 5],
        [0, 2, 5],
        [0, 2, 5],
    ]
    expected = {
        (text, len(text)) for text in (first, second, f"{third} token=[REDACTED]")
    }
    assert {(row.text, row.n_chars) for row in docs_df.collect()} == expected
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, medium_dir).collect()
    } == {0, 2, 5}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", set()),
        ("exact_dedup", {1, 3}),
        ("near_dedup", {1, 2, 3}),
        ("secret_scan", {1, 2, 3, 4, None}),
        ("packing", {1, 2, 3, 4}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, medium_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = "spam " * 300_000
    docs_df = corpus(
        spark,
        [(1, None), (1, None), (2, ""), (3, long_text), (4, long_text), (None, None)],
    )
    assert {
        row.doc_id
        for row in stage(spark, docs_df, medium_dir).select("doc_id").collect()
    } == kept
    assert stage(spark, corpus(spark, []), medium_dir).isEmpty()


def test_run_packs_most_documents(spark, small_dir):
    [(total_docs,)] = (
        connect_duckdb(small_dir).sql("SELECT count(*) FROM documents").fetchall()
    )
    assert (
        0.6 * total_docs
        < corpus_pipeline.run(spark, small_dir).filter("start = 0").count()
        < 0.95 * total_docs
    )
