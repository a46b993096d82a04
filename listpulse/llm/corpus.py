"""Shared conventions and helpers for operators that compare documents or train on them.

A *document* is a distinct (``doc_id``, ``text``) pair, with null text treated as empty. Duplicate rows
count as one document. Results are keyed by ``doc_id`` and ``text_key``, a hash of the text that
distinguishes different texts with the same id. Rows with a null id cannot be identified and are
excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.llm.batches import sanitize_text

DOC_KEY_COLUMNS = ["doc_id", "text_key"]


def with_text_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``text_key`` for rows with a non-null id."""
    valid_docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).filter(F.isnotnull("doc_id"))
    return valid_docs.withColumn("text_key", F.xxhash64("text"))


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each document marked ``kept`` in ``decisions``."""
    keyed_rows = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(sanitize_text("text")).alias("text_key"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(*DOC_KEY_COLUMNS)
    )
    kept_rows = keyed_rows.join(decisions.filter("kept"), DOC_KEY_COLUMNS, "left_semi")
    return (
        kept_rows.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def hash_sample(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return one row for each of up to ``max_rows`` distinct values of ``column``, choosing the smallest hashes.

    Sampling by hash makes the selection independent of partitioning. The input is pre-filtered to about
    ``2 * max_rows`` rows before the shuffle; otherwise every task would send its own ``max_rows`` to a single task.
    """
    hash_fraction = F.pmod(F.xxhash64(column), F.lit(2**52)) / 2**52
    candidates = df.filter(hash_fraction < 2 * max_rows / max(df.count(), 1))
    return (
        candidates.dropDuplicates([column])
        .orderBy(hash_fraction, column)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``text_key`` and ``label`` for at most ``max_rows`` labelled ids.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    label_value = F.col(label_column).cast("int")
    consistent_labels = (
        labels.select(F.col("doc_id").cast("long"), label_value.alias("label"))
        .filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
    return with_text_key(docs).join(
        F.broadcast(hash_sample(consistent_labels, "doc_id", max_rows)), "doc_id"
    )
