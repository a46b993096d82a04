"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last
preserve the document schema. Exact deduplication drops duplicate rows and rows with a null ``doc_id``.
Null text is treated as empty, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.llm.corpus import select_kept_documents
from listpulse.llm.exact_dedup import ExactDeduplicator
from listpulse.llm.near_dedup import near_duplicate_groups
from listpulse.llm.packing import pack_documents
from listpulse.llm.quality import fit_quality_model
from listpulse.llm.queries import (
    GOOD_FROM,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from listpulse.llm.secret_scan import redact_secrets
from listpulse.workspace import cleaning_up, materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus's labelled documents."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return docs.filter(model.score() >= GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest ``doc_id``."""
    return select_kept_documents(docs, ExactDeduplicator().deduplicate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per connected component of near-duplicates (80% similarity on five-word shingles)."""
    return select_kept_documents(docs, near_duplicate_groups(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text and recompute ``n_chars`` if that column exists."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their ids."""
    return pack_documents(docs, resolve_tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


@cleaning_up(keep_last=True)
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
