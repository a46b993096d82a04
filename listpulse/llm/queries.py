"""Predefined queries that each apply one operator, with production settings, to a whole table.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm import merge_dropout
from listpulse.llm.exact_dedup import ExactDeduplicator
from listpulse.llm.html.extraction import fit_extractor, generate_synthetic_pages
from listpulse.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from listpulse.llm.packing import pack_documents
from listpulse.llm.quality import fit_quality_model
from listpulse.llm.repeated_passages import remove_repeated_passages
from listpulse.llm.secret_scan import BASE_RULES, scan_secrets
from listpulse.llm.toxicity import fit_toxicity
from listpulse.llm.vector_search import VectorIndex

GOOD_FROM = 0.7
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return whether a ``doc_id`` is in the 25% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, after quantising to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < math.inf, F.floor(64 * x.cast("double"))),
    )
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return _predict(
        docs,
        fit_quality_model(docs, read_training_labels(spark, data_dir)).score(),
        GOOD_FROM,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 50 words or more that occurs earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text. Pages are unlabelled, so the model trains on synthetic pages built from their text."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id",
        "url",
        fit_extractor(generate_synthetic_pages(pages)).main_text().alias("text"),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def dropout_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with 10% BPE dropout, and decode it again as a round-trip check."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = merge_dropout.encode(read_table(spark, data_dir, "documents"), model_path)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and list the pieces with a checksum of their token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return _predict(
        docs,
        fit_toxicity(docs, read_training_labels(spark, data_dir)).score(),
        TOXIC_FROM,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document with the same text after whitespace normalisation."""
    return (
        ExactDeduplicator()
        .deduplicate(read_table(spark, data_dir, "documents"))
        .drop("text_key")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    ).drop("text_key")


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
