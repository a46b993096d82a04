"""Deduplicate long passages across a corpus, keeping the first occurrence of each.

Text is tokenized on ASCII whitespace and words are compared exactly. A word is *repeated* if it is part
of a window of ``min_words`` words that also occurs elsewhere, in any document, and is *removed* if such
a window occurs earlier, ordered by ``doc_id`` and then position. Only a sparse sample of suffixes is sorted
(see :mod:`listpulse.llm.sparse_suffixes`), but the result is identical to that of a full suffix array:

1. Count the seeds (hashes of each suffix's leading words). Most are unique, and those suffixes are dropped.
2. Partition the remaining suffixes by seed, along with their context words, then sort and match them.
3. Split hot seeds into shards, then compare each window's first occurrences across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.llm.arrays import (
    lengths_to_bounds,
    ngram_hashes,
    hash64,
    segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from listpulse.llm.batches import iter_chunks, iter_group_chunks, lists, pack_binary
from listpulse.llm.corpus import with_text_key
from listpulse.llm.sparse_suffixes import Minimisers, match_suffixes
from listpulse.llm.words import Words, to_code_point_offsets
from listpulse.operators.skew import hot_key_hashes, salted_join, get_shuffle_partitions
from listpulse.workspace import cleaning_up, materialize, materialize_with_metrics

_SUFFIX_SCHEMA = "group long, seed long, divided boolean, doc_id long, text_key long, start long, lead long, context string"
_MATCH_SCHEMA = (
    "doc_id long, text_key long, start long, stop long, later boolean, window long"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, repeated_words long, removed_words long,"
    " removed_spans array<struct<start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class PassageConfig:
    """Settings for passage deduplication. Only ``min_words`` affects the result.

    Attributes:
        min_words: minimum length of a repeated passage, in words.
        seed_words: number of leading words that suffixes must share to be compared. Lower values sample
            fewer suffixes, but let more false positives through to the sort.
        share_rows: approximate number of suffixes per shard of a seed. Each shard is sorted separately.
    """

    min_words: int = 50
    seed_words: int = 16
    share_rows: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words or self.share_rows < 1:
            raise ValueError(
                "seed_words must lie between 1 and min_words, and share_rows must be positive"
            )


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each row's text without the passages that occur earlier in the corpus.

    The output columns are ``doc_id``, ``n_words``, ``repeated_words``, ``removed_words``, ``removed_spans``
    and ``text``. Spans are aligned to word boundaries and given as end-exclusive code point offsets into
    the original text. ``text`` is the original text with those spans removed.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows are treated as one
    document: they don't count as repeats of each other, and each gets the same result. Rows with a null
    id are dropped, other columns are ignored, and empty input produces empty output.
    """
    corpus = with_text_key(docs)
    suffixes = corpus.join(_find_repeated_seeds(corpus, passages), "doc_id").mapInArrow(
        partial(_cut, passages), _SUFFIX_SCHEMA
    )
    matches = (
        suffixes.repartition(get_shuffle_partitions(docs), "group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_find_matches, passages), _MATCH_SCHEMA)
    )
    match_struct = F.struct("text_key", "start", "stop", "later")
    repeats = (
        _resolve_cross_shard_matches(matches)
        .groupBy("doc_id")
        .agg(F.collect_set(match_struct).alias("repeats"))
    )
    return corpus.join(repeats, "doc_id", "left").mapInArrow(
        _remove_repeats, _RESULT_SCHEMA
    )


@cleaning_up(keep_last=True)
def _find_repeated_seeds(corpus: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return, per ``doc_id``, the seeds that occur more than once in the corpus and their shard counts."""
    sampled = corpus.select("doc_id", "text").mapInArrow(
        partial(_sample_suffixes, passages), "doc_id long, seed long"
    )
    seeds, metrics = materialize_with_metrics(
        sampled, "seeds", hot=hot_key_hashes(sampled, "seed")
    )
    repeated_seeds = seeds.groupBy("seed").count().filter(F.col("count") > 1)
    shard_count = F.ceil(F.col("count") / passages.share_rows).alias("shares")
    joined = salted_join(
        seeds, repeated_seeds, "seed", salt="doc_id", hot=metrics["hot"]
    )
    return materialize(
        joined.groupBy("doc_id").agg(
            F.collect_set(F.struct("seed", shard_count)).alias("shared")
        ),
        "shared",
    )


def _resolve_cross_shard_matches(matches: DataFrame) -> DataFrame:
    """Compare each window's first occurrences across shards. A window has at most one such row per shard."""
    is_resolved = F.isnull("window")
    window_spec = Window.partitionBy(
        "window", F.when(is_resolved, F.xxhash64("doc_id", "start"))
    )
    location = F.struct("doc_id", "text_key", "start")
    with_bounds = matches.withColumns(
        {
            "first": F.min(location).over(window_spec),
            "last": F.max(location).over(window_spec),
        }
    )
    return with_bounds.filter(
        is_resolved | (F.col("first") != F.col("last"))
    ).withColumn(
        "later",
        F.when(is_resolved, F.col("later")).otherwise(location != F.col("first")),
    )


def _sample_suffixes(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        minimisers = Minimisers.of(words, passages.min_words, passages.seed_words)
        rows = words.text_numbers()[minimisers.positions]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"].take(rows), "seed": minimisers.seeds}
        )


def _cut(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the suffixes with repeated seeds, and assign each a group key from its seed and shard."""
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        minimisers = Minimisers.of(words, passages.min_words, passages.seed_words)
        repeated_seeds = chunk["shared"].flatten()
        shard_counts = (
            repeated_seeds.field("shares")
            .take(pc.index_in(minimisers.seeds, repeated_seeds.field("seed")))
            .fill_null(0)
            .to_numpy()
        )
        is_repeated = shard_counts > 0
        seeds = minimisers.seeds[is_repeated]
        context_starts = minimisers.first[is_repeated]
        shard_counts = shard_counts[is_repeated]
        rows = words.text_numbers()[context_starts]
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        text_keys = chunk["text_key"].to_numpy()[rows]
        starts = context_starts - words.bounds[rows]
        shard_ids = (
            hash64(hash64(doc_ids).view(np.int64) + text_keys + starts).view(np.int64)
            % shard_counts
        )
        yield pa.record_batch(
            {
                "group": seeds + shard_ids,
                "seed": seeds,
                "divided": shard_counts > 1,
                "doc_id": doc_ids,
                "text_key": text_keys,
                "start": starts,
                "lead": minimisers.positions[is_repeated] - context_starts,
                "context": words.passages(context_starts, minimisers.stop[is_repeated]),
            }
        )


def _find_matches(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of repeated words, plus the individual windows that may also occur in other shards."""
    window_words = passages.min_words
    for chunk in iter_group_chunks(batches, "group", "context"):
        contexts = Words(chunk["context"])
        left_lengths = chunk["lead"].to_numpy()
        positions = chunk["start"].to_numpy() + left_lengths
        locations = np.column_stack([chunk["doc_id"], chunk["text_key"], positions])
        ranks = np.unique(locations, axis=0, return_inverse=True)[1]
        matches = match_suffixes(
            contexts,
            left_lengths,
            segment_ids(run_bounds(chunk["group"].to_numpy())),
            ranks,
            window_words,
        )

        # All windows of a suffix overlap, so any subset of them merges into one contiguous range.
        for is_later, mask in (
            (True, matches.later),
            (False, matches.repeated & ~matches.later),
        ):
            rows = np.flatnonzero(mask.any(axis=1))
            min_offsets = mask[rows].argmax(axis=1)
            max_offsets = mask.shape[1] - 1 - mask[rows, ::-1].argmax(axis=1)
            yield _build_match_batch(
                chunk,
                rows,
                positions[rows] - max_offsets,
                positions[rows] - min_offsets + window_words,
                is_later,
            )

        is_sharded = chunk["divided"].to_numpy(zero_copy_only=False)
        if is_sharded.any():
            rows, offsets = np.nonzero(
                matches.owned & ~matches.later & is_sharded[:, None]
            )
            hashes = ngram_hashes(contexts.hashes(), window_words)[
                contexts.bounds[rows] + left_lengths[rows] - offsets
            ]
            window_hashes = (
                hash64(hashes).view(np.int64) ^ chunk["seed"].to_numpy()[rows]
            )
            yield _build_match_batch(
                chunk,
                rows,
                positions[rows] - offsets,
                positions[rows] - offsets + window_words,
                False,
                window_hashes,
            )


def _build_match_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    is_later: bool,
    window_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": suffixes["doc_id"].take(rows),
            "text_key": suffixes["text_key"].take(rows),
            "start": starts,
            "stop": stops,
            "later": np.full(len(rows), is_later),
            "window": (
                pa.nulls(len(rows), pa.int64())
                if window_hashes is None
                else window_hashes
            ),
        }
    )


def _remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words, repeats = Words(chunk["text"]), chunk["repeats"].flatten()
        rows = segment_ids(
            lengths_to_bounds(
                pc.list_value_length(chunk["repeats"]).fill_null(0).to_numpy()
            )
        )
        text_keys, starts, stops, is_later = (
            column.to_numpy(zero_copy_only=False) for column in repeats.flatten()
        )
        is_same_text = text_keys == chunk["text_key"].to_numpy()[rows]
        is_repeated, is_removed = np.zeros((2, len(words.codes)), bool)
        for word_mask, repeat_mask in (
            (is_repeated, is_same_text),
            (is_removed, is_same_text & is_later),
        ):
            word_mask[
                concat_ranges(
                    (words.bounds[rows] + starts)[repeat_mask],
                    (stops - starts)[repeat_mask],
                )
            ] = True
        spans, text = _remove_words(words, is_removed)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "repeated_words": segment_sums(is_repeated, words.bounds),
                "removed_words": segment_sums(is_removed, words.bounds),
                "removed_spans": spans,
                "text": text,
            }
        )


def _remove_words(words: Words, is_removed: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return, for each text, the spans of consecutive removed words and the remaining text."""
    text_ids = words.text_numbers()
    runs = run_bounds(2 * text_ids + is_removed)
    first_words = runs[:-1][is_removed[runs[:-1]]]
    last_words = runs[1:][is_removed[runs[:-1]]] - 1
    byte_starts = words.starts[first_words]
    byte_ends = words.ends[last_words]
    text_byte_starts = words.text_bounds[text_ids[first_words]]
    char_starts, char_ends, text_char_starts = to_code_point_offsets(
        words.data, np.stack([byte_starts, byte_ends, text_byte_starts])
    )
    spans = pa.StructArray.from_arrays(
        [char_starts - text_char_starts, char_ends - text_char_starts], ["start", "end"]
    )
    span_bounds = np.searchsorted(first_words, words.bounds)

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        words.text_bounds[1:] - 1
    ] = False
    lengths = (
        np.diff(words.text_bounds)
        - 1
        - segment_sums(byte_ends - byte_starts, span_bounds)
    )
    return lists(spans, span_bounds), pack_binary(
        words.data[keep_mask], lengths_to_bounds(lengths)
    ).view(pa.string())
