"""Incremental exact deduplication of a corpus ingested in batches.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
Each batch produces an immutable :class:`Snapshot` of the texts it added: their digests and binary fuse
filters over those digests. Later batches probe the filters, and only the hits are joined to the
snapshot's entries. Digests that repeat within a batch are grouped separately. In both cases a digest
match only identifies candidates, which are verified byte for byte; no other texts are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.llm.corpus import DOC_KEY_COLUMNS, with_text_key
from listpulse.llm.fuse_filter import FuseFilter
from listpulse.operators.skew import hot_key_hashes, salted_join, get_shuffle_partitions
from listpulse.workspace import cleaning_up, materialize, materialize_with_metrics

_FILTER_SCHEMA = "shard long, seed int, segment_length int, fingerprints binary"
_ENTRY_SCHEMA = "digest long, keep_id long, text_key long"

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def normalise_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " ")


@dataclass(frozen=True)
class Snapshot:
    """An immutable index of the distinct texts that one batch added to the corpus.

    Attributes:
        docs: the source batch, which holds the texts; the snapshot does not copy them.
        entries: the exact lookup table, with the ``digest`` and canonical document of each added text.
        filters: one binary fuse filter per non-empty shard of digests.
        shards: the number of shards.
    """

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    shards: int

    def write(self, path: str) -> None:
        """Write the entries and filters as Parquet to a new directory."""
        self.entries.write.parquet(f"{path}/entries")
        self.filters.withColumn("shards", F.lit(self.shards)).write.parquet(
            f"{path}/filters"
        )

    @classmethod
    def read(cls, path: str, docs: DataFrame) -> Snapshot:
        """Load a snapshot from ``path``. ``docs`` must be the batch it was built from."""
        spark = docs.sparkSession
        filters = spark.read.schema(f"{_FILTER_SCHEMA}, shards int").parquet(
            f"{path}/filters"
        )
        num_shards = filters.agg(F.max("shards")).first()[0] or 1
        return cls(
            docs,
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries"),
            filters.drop("shards"),
            num_shards,
        )


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds exact duplicate texts. All snapshots of a corpus must use the same ``digest_bits``.

    Attributes:
        digest_bits: the digest length in bits, at most 64. Shorter digests only cause more text comparisons.
        shard_keys: the approximate maximum number of digests per task when building or probing a filter.
    """

    digest_bits: int = 64
    shard_keys: int = 1_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.digest_bits <= 64 or self.shard_keys < 1:
            raise ValueError(
                "digest_bits must lie between 1 and 64, and shard_keys must be positive"
            )

    @cleaning_up(keep_last=True)
    def deduplicate(self, docs: DataFrame, batches: int = 2) -> DataFrame:
        """Deduplicate a whole corpus, processing it in ``batches`` ascending id ranges.

        Returns one row per document: ``doc_id``, ``keep_id`` (the smallest id with the same text),
        ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``text_key``. The result
        doesn't depend on ``batches``.

        Null text is treated as empty, and texts are compared in full regardless of length. Duplicate
        rows count as one document, rows with a null id are dropped, and other columns are ignored.
        Empty input produces an empty result.
        """
        snapshots, batch_decisions = [], []
        for batch in _split_by_id_range(docs, batches):
            decisions, snapshot = self.ingest(batch, snapshots)
            batch_decisions.append(decisions)
            snapshots.append(snapshot)
        members = union_all(batch_decisions).withColumn(
            "group", F.struct("keep_id", "text_sha256")
        )
        group_sizes = (
            members.filter(~F.col("kept"))
            .groupBy("group")
            .agg((F.count("*") + 1).alias("group_size"))
        )
        result = salted_join(
            members, group_sizes, "group", salt="doc_id", how="left"
        ).fillna(1, "group_size")
        return materialize(
            result.select(
                "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key"
            ),
            "copies",
        )

    def ingest(
        self, batch: DataFrame, snapshots: Sequence[Snapshot] = ()
    ) -> tuple[DataFrame, Snapshot]:
        """Deduplicate a new batch and return the decisions and a snapshot of the texts it adds.

        The decision columns are ``doc_id``, ``text_key``, ``text_sha256``, ``keep_id`` and ``kept``. A text
        already in a snapshot retains its canonical document. Among new duplicates, the smallest id is kept.
        Ids must not be reused in later batches.
        """
        digests, metrics = self._digests(batch)
        digest_counts = digests.groupBy("digest").count()
        filter_hits = [
            materialize(
                self._screen(digest_counts, metrics["size"], snapshot), "positives"
            )
            for snapshot in snapshots
        ]
        candidate_digests = union_all(
            [digest_counts.filter(F.col("count") > 1).select("digest"), *filter_hits]
        ).distinct()
        candidates = salted_join(
            digests.select(*DOC_KEY_COLUMNS, "digest"),
            candidate_digests,
            "digest",
            "doc_id",
            hot=metrics["hot"],
        )
        candidate_texts = materialize(_join_texts(candidates, batch), "suspects")

        new_groups = candidate_texts.groupBy("digest", "text").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("keeper")
        )
        existing_groups = [
            _fetch_candidate_texts(snapshot, hits)
            for snapshot, hits in zip(snapshots, filter_hits, strict=True)
        ]
        all_groups = union_all(
            groups.withColumn("age", F.lit(index))
            for index, groups in enumerate([*existing_groups, new_groups])
        )
        is_canonical = F.col("keeper") == F.struct(*DOC_KEY_COLUMNS)
        canonical_ids = (
            salted_join(
                candidate_texts,
                all_groups.withColumnRenamed("text", "held_text"),
                "digest",
                salt="doc_id",
            )
            .withColumn(
                "age", F.when(F.col("text") == F.col("held_text"), F.col("age"))
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.min_by("keeper.doc_id", "age").alias("keep_id"),
                F.min_by(is_canonical, "age").alias("kept"),
            )
        )
        resolved = digests.join(canonical_ids, DOC_KEY_COLUMNS, "left").withColumn(
            "keep_id", F.coalesce("keep_id", "doc_id")
        )
        decisions = materialize(resolved.fillna(True, "kept"), "decisions")
        return decisions.drop("digest"), self._snapshot(
            batch, decisions, metrics["size"]
        )

    def _digests(self, batch: DataFrame) -> tuple[DataFrame, dict]:
        hashed = with_text_key(batch).select(
            *DOC_KEY_COLUMNS,
            F.sha2(normalise_whitespace(F.col("text")), 256).alias("text_sha256"),
        )
        digest = F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - self.digest_bits)
        digests = hashed.distinct().withColumn("digest", digest)
        return materialize_with_metrics(
            digests, "digests", size=F.count("*"), hot=hot_key_hashes(digests, "digest")
        )

    def _screen(
        self, digests: DataFrame, num_rows: int, snapshot: Snapshot
    ) -> DataFrame:
        """Return the distinct digests that pass a snapshot's filters.

        For a large batch, each shard is split into parts and its filter is replicated to each part.
        """
        num_parts = max(1, math.ceil(num_rows / snapshot.shards / self.shard_keys))
        part = F.pmod(F.xxhash64("digest"), F.lit(num_parts)).cast("int")
        incoming = digests.select(
            "digest", _shard_column(snapshot.shards), part.alias("part")
        )
        filters = snapshot.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1)))
        )
        cogrouped = incoming.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest long")

    def _snapshot(
        self, batch: DataFrame, decisions: DataFrame, num_rows: int
    ) -> Snapshot:
        entries = decisions.filter("kept").select("digest", "keep_id", "text_key")
        num_shards = max(
            math.ceil(num_rows / self.shard_keys), get_shuffle_partitions(batch)
        )
        filters = (
            entries.select("digest", _shard_column(num_shards))
            .groupBy("shard")
            .applyInArrow(_build_filter, _FILTER_SCHEMA)
        )
        return Snapshot(batch, entries, materialize(filters, "filters"), num_shards)


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split rows with a non-null id into id ranges.

    Percentiles are rounded to doubles, so the first and last ranges are open-ended.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    doc_id = F.col("doc_id").cast("long")
    fractions = [index / batches for index in range(1, batches)]
    percentiles = (
        docs.agg(F.approx_percentile(doc_id, fractions, 1000)).first()[0]
        if fractions
        else None
    )
    if not percentiles:
        return [docs.filter(doc_id.isNotNull())]
    split_points = sorted(set(percentiles))
    middle_batches = [
        docs.filter((doc_id >= low) & (doc_id < high))
        for low, high in pairwise(split_points)
    ]
    return [
        docs.filter(doc_id < split_points[0]),
        *middle_batches,
        docs.filter(doc_id >= split_points[-1]),
    ]


def _shard_column(num_shards: int) -> Column:
    return F.pmod("digest", F.lit(num_shards)).alias("shard")


def _join_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    return (
        with_text_key(docs)
        .join(doc_keys, DOC_KEY_COLUMNS)
        .withColumn("text", normalise_whitespace(F.col("text")))
    )


def _fetch_candidate_texts(snapshot: Snapshot, filter_hits: DataFrame) -> DataFrame:
    matched_entries = snapshot.entries.join(
        filter_hits, "digest", "left_semi"
    ).withColumnRenamed("keep_id", "doc_id")
    return (
        _join_texts(matched_entries, snapshot.docs)
        .select("digest", "text", F.struct(*DOC_KEY_COLUMNS).alias("keeper"))
        .distinct()
    )


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(shard["digest"].to_numpy())
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_length": pa.array([fuse_filter.segment_length], pa.int32()),
            "fingerprints": [fuse_filter.fingerprints.tobytes()],
        }
    )


def _probe_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    is_hit = np.zeros(len(incoming), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"],
            row["segment_length"],
            np.frombuffer(row["fingerprints"], np.uint8),
        )
        is_hit |= fuse_filter.may_contain(incoming["digest"].to_numpy())
    return incoming.select(["digest"]).filter(is_hit)
