"""Pack tokenized documents into training sequences, ordered by document id.

The documents' tokens are concatenated into one stream, so the only decision is where to cut it. A cut
between documents is free, a cut at a sentence boundary has a penalty, and a mid-sentence cut has a higher
one. Dynamic programming finds the cuts that minimise padding plus penalties.

The stream is range-partitioned by document id into *shards* with about the same amount of text, which are
packed in parallel. Only the last sequence of a shard can be much shorter than the window.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.llm.arrays import concat_ranges, run_bounds, sorted_union
from listpulse.llm.batches import iter_chunks, pack_binary
from listpulse.llm.corpus import DOC_KEY_COLUMNS, with_text_key
from listpulse.llm.word_tokens import WordTokenizer
from listpulse.llm.words import Words
from listpulse.workspace import cleaning_up, materialize_with_metrics

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, sharding and cut penalties. Penalties are measured in padding tokens.

    Attributes:
        window: the maximum number of tokens in a sequence.
        end_id: the end-of-document token id, appended to every document.
        sentence_penalty: the cost of cutting a document after a sentence or a line.
        split_penalty: the cost of cutting within a sentence.
        split_every: the number of tokens between candidate cuts within a long sentence.
        shard_bytes: the target amount of text per shard.
        max_shards: the cap on the shard count. Beyond it, shards get larger instead.
        horizon_tokens: the number of tokens a task plans at once. A typical shard fits, and gets optimal
            cuts. In a larger shard, the last sequence of each span is replanned with the next span.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 24
    split_penalty: int = 96
    split_every: int = 64
    shard_bytes: int = 24 << 20
    max_shards: int = 100_000
    horizon_tokens: int = 16_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.window,
                self.split_every,
                self.shard_bytes,
                self.max_shards,
                self.horizon_tokens,
            )
            < 1
        ):
            raise ValueError(
                "window, split_every, shard_bytes, max_shards and horizon_tokens must be positive"
            )
        if min(self.end_id, self.sentence_penalty, self.split_penalty) < 0:
            raise ValueError("end_id and the penalties must not be negative")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per piece: the part of a document within one sequence.

    A piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``token_ids`` (unsigned 32-bit, little-endian).
    Sequence ids increase in stream order but have gaps between shards. The result depends only on the
    rows, not on how they are partitioned.

    A null or empty text yields only the end token, and a long text spans as many sequences as it needs.
    Duplicate rows are packed once, and different texts with the same id are packed consecutively. Rows with
    a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    # A Python worker loads a broadcast once, so the initially empty word cache persists across the worker's tasks.
    model = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text(encoding="utf-8"), [])
    )
    corpus = with_text_key(docs)
    shard_boundaries = _compute_shard_boundaries(corpus, packing)

    @F.arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(shard_boundaries, doc_ids.to_numpy(), "right"), pa.int32()
        )

    return (
        corpus.withColumn("shard", assign_shard("doc_id"))
        .repartitionById(len(shard_boundaries) + 1, "shard")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(partial(_pack_shards, model, packing), _PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into training rows, one per sequence.

    A row has ``sequence_id``, ``length`` (without padding), ``token_ids`` and ``pieces``: the ``offset``,
    ``doc_id`` and ``start`` of each piece in order, for attention masks and positions. Tokens are padded to
    the window unless the length is a power of two, which is a batch shape of its own. A sequence has at most
    as many pieces as tokens, so group size is bounded. Other columns are ignored, and empty input gives
    empty output.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_ids"
        ),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start"))).alias(
            "pieces"
        ),
    )
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(packing.window)
        .cast("int")
    )
    return sequences.withColumn(
        "token_ids",
        F.rpad("token_ids", 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return minimum-cost cuts from ascending ``positions``, including the first and last, at most ``window`` apart.

    Total padding is ``window`` per sequence minus the token count, which is constant. The cost of a
    position is therefore its penalty plus ``window`` plus the minimum cost within the preceding window.
    A monotonic queue tracks that sliding-window minimum, so the algorithm runs in linear time.
    Ties are broken in favour of the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


@cleaning_up()
def _compute_shard_boundaries(corpus: DataFrame, packing: PackingConfig) -> np.ndarray:
    """Return the document ids at which shards begin, as quantiles of a size-weighted sample."""
    sample_probability = (F.octet_length("text") + 16) * (
        _SAMPLES_PER_SHARD / packing.shard_bytes
    )
    draw = (
        F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(2**52)) / 2**52 / sample_probability
    )
    sampled = (
        corpus.select("doc_id", draw.alias("draw")).filter(F.col("draw") < 1).distinct()
    )
    samples, metrics = materialize_with_metrics(
        sampled, "shard-marks", marks=F.count("*")
    )
    subsample_fraction = (
        _SAMPLES_PER_SHARD * packing.max_shards / max(metrics["marks"], 1)
    )
    doc_ids = np.unique(
        samples.filter(F.col("draw") < subsample_fraction)
        .select("doc_id")
        .toArrow()["doc_id"]
        .to_numpy()
    )
    num_shards = max(math.ceil(len(doc_ids) / _SAMPLES_PER_SHARD), 1)
    return doc_ids[np.arange(1, num_shards) * len(doc_ids) // num_shards]


@dataclass(frozen=True)
class _TokenSpan:
    """Consecutive tokens of a shard with their documents and candidate cuts. Positions are relative to the shard."""

    tokens: np.ndarray
    doc_ids: np.ndarray
    doc_starts: np.ndarray
    doc_ends: np.ndarray
    cuts: np.ndarray
    penalties: np.ndarray

    @classmethod
    def joined(cls, spans: Iterable[_TokenSpan]) -> _TokenSpan:
        return cls(
            *map(
                np.concatenate,
                zip(*(vars(span).values() for span in spans), strict=True),
            )
        )

    @property
    def end(self) -> int:
        return int(self.doc_ends[-1])

    @property
    def start(self) -> int:
        return self.end - len(self.tokens)

    def after(self, position: int) -> _TokenSpan:
        doc_mask = self.doc_ends > position
        cut_mask = self.cuts > position
        tokens = self.tokens[position - self.start :].copy()
        doc_arrays = (
            self.doc_ids[doc_mask],
            self.doc_starts[doc_mask],
            self.doc_ends[doc_mask],
        )
        return _TokenSpan(
            tokens, *doc_arrays, self.cuts[cut_mask], self.penalties[cut_mask]
        )

    def plan(self, window: int) -> np.ndarray:
        return np.array(
            find_optimal_cuts(
                [self.start, *self.cuts.tolist()], [0, *self.penalties.tolist()], window
            )
        )


def _pack_shards(
    model: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(*model.value)
    for shard, chunks in groupby(
        _deduplicate_by_shard(batches), lambda chunk: chunk["shard"][0].as_py()
    ):
        sequence_id, pending = shard << 32, []
        for chunk in chunks:
            pending.append(
                _tokenize(chunk, pending[-1].end if pending else 0, tokenizer, packing)
            )
            if pending[-1].end - pending[0].start > packing.horizon_tokens:
                span = _TokenSpan.joined(pending)
                cuts = span.plan(packing.window)[:-1]
                yield from _split_into_pieces(span, cuts, sequence_id)
                sequence_id = sequence_id + len(cuts) - 1
                pending = [span.after(cuts[-1])]
        span = _TokenSpan.joined(pending)
        pending.clear()
        yield from _split_into_pieces(span, span.plan(packing.window), sequence_id)


def _deduplicate_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop consecutive duplicates from sorted rows and yield chunks that each belong to a single shard."""
    last_key = None
    for chunk in iter_chunks(batches, "text", 4 << 20):
        keys = list(
            zip(*(chunk[column].to_pylist() for column in DOC_KEY_COLUMNS), strict=True)
        )
        deduplicated = chunk.filter(
            [key != previous_key for previous_key, key in pairwise([last_key, *keys])]
        )
        last_key = keys[-1]
        yield from (
            deduplicated[start:stop]
            for start, stop in pairwise(run_bounds(deduplicated["shard"].to_numpy()))
        )


def _tokenize(
    docs: pa.RecordBatch,
    start_offset: int,
    tokenizer: WordTokenizer,
    packing: PackingConfig,
) -> _TokenSpan:
    words = Words(docs["text"])
    token_ids, word_bounds = tokenizer.encode(words)
    doc_bounds = word_bounds[words.bounds] + np.arange(len(docs) + 1)
    is_sentence_end = pc.match_substring_regex(
        words.vocabulary, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    end_word_indices = np.flatnonzero(
        is_sentence_end[words.codes] | words.before_any(b"\n")
    )
    sentence_ends = (
        word_bounds[end_word_indices + 1] + words.text_numbers()[end_word_indices]
    )

    # Keep the end token attached to the document's last sentence.
    sentence_bounds = sorted_union(
        sentence_ends[~np.isin(sentence_ends, doc_bounds - 1, kind="table")], doc_bounds
    )
    step = min(packing.split_every, packing.window)
    split_counts = (np.diff(sentence_bounds) - 1) // step
    splits = sentence_bounds[:-1].repeat(split_counts) + step * concat_ranges(
        np.ones_like(split_counts), split_counts
    )
    cuts = sorted_union(sentence_bounds[1:], splits)
    penalties = np.full(len(cuts), packing.sentence_penalty)
    penalties[np.searchsorted(cuts, splits)] = packing.split_penalty
    penalties[np.searchsorted(cuts, doc_bounds[1:])] = 0

    tokens = np.insert(token_ids, word_bounds[words.bounds[1:]], packing.end_id)
    doc_bounds += start_offset
    return _TokenSpan(
        tokens,
        docs["doc_id"].to_numpy(),
        doc_bounds[:-1],
        doc_bounds[1:],
        cuts + start_offset,
        penalties,
    )


def _split_into_pieces(
    span: _TokenSpan, cuts: np.ndarray, first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    bounds = sorted_union(cuts, span.doc_ends[span.doc_ends < cuts[-1]])
    starts = bounds[:-1]
    doc_indices = np.searchsorted(span.doc_ends, starts, "right")
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": span.doc_ids[doc_indices],
            "start": starts - span.doc_starts[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": (span.doc_ends - span.doc_starts)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": pack_binary(
                span.tokens.astype("<u4", copy=False), bounds - span.start
            ),
        }
    )
    return iter_chunks([pieces], "token_ids")
