"""Vectorised word splitting with dictionary encoding, so that per-word work runs once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listpulse.llm.arrays import (
    lengths_to_bounds,
    hash64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from listpulse.llm.batches import pack_binary, unpack_binary

WHITE_SPACE = b" \t\n\v\f\r"


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_values``."""
    return translate(data, bytes(byte in byte_values for byte in range(256))).view(bool)


def concat_with_terminator(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by ``terminator``, and their offsets."""
    return unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", terminator)
    )


def to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 data to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


class Words:
    """The words in a batch of texts, in order. A word is a maximal run of bytes not in ``separators``.

    Attributes:
        data: the concatenated bytes of the texts, each followed by one space.
        text_bounds: the byte offsets that delimit the texts in ``data``.
        starts, ends: the start and end byte offset of each word in ``data``.
        bounds: the word offsets that delimit the texts.
        counts: the number of words in each text.
        vocabulary: the distinct words.
        codes: the index of each word in ``vocabulary``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.text_bounds = concat_with_terminator(texts, b" ")
        is_word_byte = ~byte_mask(self.data, separators + b" ")
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        encoded = pack_binary(
            self.data[is_word_byte], lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary.view(pa.string())
        self.codes = encoded.indices.to_numpy().astype(np.int64)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across chunks."""
        data, bounds = unpack_binary(self.vocabulary)
        byte_positions = concat_ranges(
            np.zeros(len(bounds) - 1, np.int64), np.diff(bounds)
        )
        return hash64(segment_sums(hash64(byte_positions << 8 | data), bounds))[
            self.codes
        ]

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def before_any(self, separators: bytes) -> np.ndarray:
        """Return a mask of the words that are followed by any of ``separators`` before the next word."""
        mask = np.zeros(len(self.starts) + 1, bool)
        mask[
            np.searchsorted(
                self.starts, np.flatnonzero(byte_mask(self.data, separators))
            )
        ] = True
        return mask[1:]

    def passages(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return the text of each word range, from its start index (inclusive) to its stop index (exclusive)."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[stop_indices - 1].tolist(),
            strict=True,
        )
        return pa.array([data[start:end] for start, end in spans], pa.binary()).view(
            pa.string()
        )
