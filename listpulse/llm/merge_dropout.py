"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

Encoding starts from single characters and processes a priority queue of candidate merges, best score first
and leftmost on a tie. With dropout (Provilkov et al., "BPE-Dropout", 2020), a dequeued candidate is skipped
if a hash of the seed, document id, position and piece falls below the dropout rate. A word's segmentation
therefore varies by position and seed, but is deterministic across runs and independent of partitioning.
Without dropout, the token ids match SentencePiece's.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.llm.arrays import (
    lengths_to_bounds,
    hash64,
    hash64_scalar,
    concat_ranges,
    segment_sums,
)
from listpulse.llm.batches import iter_chunks, lists, sanitize_text
from listpulse.llm.piece_vocabulary import PieceVocabulary

_NO_CANDIDATE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class DropoutConfig:
    """Configuration for BPE merge-dropout.

    Attributes:
        rate: the probability that a candidate merge is skipped.
        seed: the hash seed. Vary it to get different segmentations, for example one per training epoch.
        lockstep_length: the maximum word length for vectorised merging; longer words use a heap.
            Does not affect the result.
    """

    rate: float = 0.1
    seed: int = 0
    lockstep_length: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.rate <= 1:
            raise ValueError("rate must lie between 0 and 1")

    def skips(self, position_keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the merges into ``pieces`` that are skipped, given the key of each merge position."""
        return hash64(
            position_keys ^ pieces.astype(np.int64) << 40, self.seed
        ) >> 32 < int(self.rate * 2**32)

    def skips_one(self, position_key: int, piece: int) -> bool:
        """Scalar version of :meth:`skips`."""
        return hash64_scalar(position_key ^ piece << 40, self.seed) >> 32 < int(
            self.rate * 2**32
        )


def encode(
    docs: DataFrame, model_path: str, dropout: DropoutConfig = DropoutConfig()
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``token_ids`` and ``lossless`` (whether the ids round-trip to the text).

    Null or empty text yields no token ids, and long texts are never truncated. Each input row produces one
    output row: duplicate rows get identical results, and a null id is treated like any other key. Other
    columns are ignored, and an empty input returns an empty DataFrame.
    """
    doc_id = F.col("doc_id").cast("long")
    keyed_df = docs.select(
        doc_id, F.xxhash64(doc_id).alias("key"), sanitize_text("text").alias("text")
    )
    encode_partition = partial(_encode_batches, PieceVocabulary(model_path), dropout)
    return keyed_df.mapInArrow(
        encode_partition, "doc_id long, token_ids array<int>, lossless boolean"
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control, null and unknown ids produce no text, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(
        partial(_decode_batches, PieceVocabulary(model_path)),
        "doc_id long, text string",
    )


def encode_texts(
    vocabulary: PieceVocabulary,
    dropout: DropoutConfig,
    texts: pa.Array,
    keys: np.ndarray,
) -> pa.Array:
    """Return the token ids of each text, using its 64-bit key for the dropout hash."""
    prefixed_texts = [text and vocabulary.prefix + text for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in prefixed_texts], np.int64)
    text_bounds = lengths_to_bounds(lengths)
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
    char_ids = vocabulary.letters(code_points)
    position_keys = concat_ranges(keys >> 1, lengths)

    # No merge can span two characters that are never adjacent in a piece, so split there and merge each word independently.
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.may_join(char_ids)
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    word_starts = word_bounds[:-1]
    word_lengths = np.diff(word_bounds)

    symbols = char_ids.copy()
    is_short = (word_lengths > 1) & (word_lengths <= dropout.lockstep_length)
    for length in np.flatnonzero(np.bincount(word_lengths[is_short])).tolist():
        indices = word_starts[word_lengths == length] + np.arange(length)[:, None]
        symbols[indices] = _merge_vectorised(
            vocabulary, dropout, char_ids[indices], position_keys[indices[0]]
        )
    is_long = word_lengths > dropout.lockstep_length
    for start, stop in zip(
        word_starts[is_long].tolist(), word_bounds[1:][is_long].tolist(), strict=True
    ):
        symbols[start:stop] = _merge_by_heap(
            vocabulary,
            dropout,
            char_ids[start:stop].tolist(),
            int(position_keys[start]),
        )

    is_token = symbols >= 0
    return _with_byte_fallback(
        vocabulary,
        symbols[is_token],
        code_points[is_token],
        lengths_to_bounds(segment_sums(is_token, text_bounds)),
    )


def _merge_by_heap(
    vocabulary: PieceVocabulary,
    dropout: DropoutConfig,
    symbols: list[int],
    start_key: int,
) -> list[int]:
    """Apply BPE merges to one word. Each piece id is stored at its first character, and its other positions become -1."""
    length, heap = len(symbols), []
    next_index = list(range(1, length + 2))
    prev_index = list(range(-1, length))

    def add_candidate(left: int, right: int) -> None:
        if left >= 0 and right < length:
            piece = vocabulary.merged_one(symbols[left], symbols[right])
            if piece != vocabulary.none:
                heapq.heappush(
                    heap,
                    (
                        int(vocabulary.ranks[piece]),
                        left,
                        right,
                        next_index[right],
                        piece,
                    ),
                )

    for position in range(length - 1):
        add_candidate(position, position + 1)
    while heap:
        _, left, right, end, piece = heapq.heappop(heap)
        is_stale = (
            symbols[left] < 0 or next_index[left] != right or next_index[right] != end
        )
        if not is_stale and not dropout.skips_one(start_key + right, piece):
            symbols[left], symbols[right], next_index[left], prev_index[end] = (
                piece,
                -1,
                end,
                left,
            )
            add_candidate(prev_index[left], left)
            add_candidate(left, end)
    return symbols


def _merge_vectorised(
    vocabulary: PieceVocabulary,
    dropout: DropoutConfig,
    char_ids: np.ndarray,
    start_keys: np.ndarray,
) -> np.ndarray:
    """Vectorised version of :func:`_merge_by_heap` for a batch of equal-length words, one word per column.

    Each iteration processes the best remaining candidate of every word. Sentinel rows of ``none`` above
    and below the characters ensure that every piece has two neighbours.
    """
    num_words = char_ids.shape[1]
    padded = np.pad(char_ids, ((1, 1), (0, 0)), constant_values=vocabulary.none)
    symbols = padded.ravel()
    indices = np.arange(padded.size)
    next_index = indices + num_words
    prev_index = indices - num_words
    priorities = np.full(padded.size, _NO_CANDIDATE, np.int64)
    pieces = np.empty_like(symbols)
    no_merge_priority = int(vocabulary.ranks[vocabulary.none]) << 32

    def add_candidates(left: np.ndarray | slice, right: np.ndarray | slice) -> None:
        pieces[left] = merged = vocabulary.merged(symbols[left], symbols[right])
        priorities[left] = vocabulary.ranks.take(merged) << 32 | indices[left]

    add_candidates(slice(num_words, -2 * num_words), slice(2 * num_words, -num_words))
    while True:
        best_priorities = priorities.reshape(padded.shape)[1:-2].min(axis=0)
        left = best_priorities[best_priorities < no_merge_priority] & 0xFFFFFFFF
        if not len(left):
            return padded[1:-1]
        priorities[left] = _NO_CANDIDATE
        row, word_index = np.divmod(next_index[left], num_words)
        left = left[~dropout.skips(start_keys[word_index] + row - 1, pieces[left])]
        right = next_index[left]
        end = next_index[right]
        symbols[left], symbols[right], next_index[left], prev_index[end] = (
            pieces[left],
            -1,
            end,
            left,
        )
        priorities[right] = _NO_CANDIDATE
        add_candidates(
            np.concatenate([prev_index[left], left]), np.concatenate([left, end])
        )


def _with_byte_fallback(
    vocabulary: PieceVocabulary,
    token_ids: np.ndarray,
    code_points: np.ndarray,
    bounds: np.ndarray,
) -> pa.Array:
    """Replace out-of-vocabulary characters with the token ids of their UTF-8 bytes."""
    is_unknown = token_ids == vocabulary.none
    if not is_unknown.any():
        return lists(token_ids, bounds)
    token_counts = np.ones(len(token_ids), np.int64)
    token_counts[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    expanded_ids = token_ids.repeat(token_counts)
    utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
    expanded_ids[is_unknown.repeat(token_counts)] = vocabulary.byte_ids[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return lists(expanded_ids, lengths_to_bounds(token_counts)[bounds])


def _encode_batches(
    vocabulary: PieceVocabulary,
    dropout: DropoutConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        token_ids = encode_texts(
            vocabulary, dropout, chunk["text"], chunk["key"].to_numpy()
        )
        lossless = pc.equal(vocabulary.decode(token_ids), chunk["text"])
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "token_ids": token_ids, "lossless": lossless}
        )


def _decode_batches(
    vocabulary: PieceVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "token_ids"):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": vocabulary.decode(chunk["token_ids"])}
        )
