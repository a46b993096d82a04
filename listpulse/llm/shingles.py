"""Word shingle sets, with similarity sketches, similarity bounds and exact overlap computation.

Text is ASCII-lowercased and tokenized on ASCII whitespace. Its shingle set contains the distinct n-grams of
``shingle_size`` words. A shorter text yields one shingle of all its words, and a text with no words an empty set.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listpulse.llm.arrays import (
    hash_to_range,
    lengths_to_bounds,
    ngram_hashes,
    hash64,
    segment_ids,
    factorize_pairs,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from listpulse.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch, stored as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build the shingle sets of ``texts``."""
        words = Words(pc.ascii_lower(texts))
        padded, starts, bounds = _pad_short_texts(words, words.hashes(), shingle_size)
        hashes = ngram_hashes(padded, shingle_size)[starts]
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first = np.zeros(len(hashes) + 1, bool)
        is_first[run_bounds(hashes)] = is_first[bounds] = True
        return cls(
            hashes[is_first[:-1]], lengths_to_bounds(segment_sums(is_first, bounds))
        )

    def sizes(self) -> np.ndarray:
        """Return the number of elements in each set."""
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit words per set. Equal sets have equal digests."""
        return np.column_stack(
            [segment_sums(hash64(self.hashes, key), self.bounds) for key in (-2, -3)]
        )

    def sketches(self, num_bins: int, seed: int) -> np.ndarray:
        """Return ``num_bins`` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

        See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each pass hashes every
        element to a bin and to a value greater than those of all earlier passes, and each bin keeps its
        minimum. A sketch is therefore final once all its bins are filled, which takes about
        ``size + num_bins * log(num_bins)`` hashes. After ``num_bins`` passes, each further pass assigns all
        elements to one bin, which guarantees that every bin fills. The number of matching bins obeys Chernoff bounds.
        """
        sketches = np.full((len(self.bounds) - 1, num_bins), _EMPTY_BIN, np.uint64)
        pending_sets = np.flatnonzero(self.sizes())
        sizes = self.sizes()
        elements = hash64(self.hashes, seed)
        bin_offsets = segment_ids(self.bounds) * num_bins
        for pass_index in range(2 * num_bins):
            pass_hashes = hash64(elements, pass_index)
            target_bins = bin_offsets + (
                hash_to_range(pass_hashes, num_bins)
                if pass_index < num_bins
                else pass_index - num_bins
            )
            np.minimum.at(
                sketches.ravel(),
                target_bins,
                pass_hashes & np.uint64(2**48 - 1) | np.uint64(pass_index << 48),
            )
            has_empty_bin = sketches[pending_sets].max(axis=1) == _EMPTY_BIN
            if not has_empty_bin.any():
                break
            if not has_empty_bin.all():
                element_mask = np.repeat(has_empty_bin, sizes[pending_sets])
                elements = elements[element_mask]
                bin_offsets = bin_offsets[element_mask]
                pending_sets = pending_sets[has_empty_bin]
        return sketches

    def parities(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a parity bitmap per set, in which each element toggles one bit, as packed bytes and their offsets.

        Shared elements cancel out, so the Hamming distance of two bitmaps is a lower bound on the size of the
        sets' symmetric difference. Widths are powers of two, with 4 to 8 bits per element; see :func:`folded`.
        """
        widths = 2 ** np.ceil(np.log2(np.maximum(4 * self.sizes(), 64))).astype(
            np.int64
        )
        bit_bounds = lengths_to_bounds(widths)
        set_ids = segment_ids(self.bounds)
        bit_indices = bit_bounds[set_ids] + (
            self.hashes.view(np.int64) & (widths - 1)[set_ids]
        )
        toggle_counts = np.zeros(bit_bounds[-1], np.uint8)
        np.add.at(toggle_counts, bit_indices, np.uint8(1))
        return np.packbits(toggle_counts & 1), bit_bounds // 8


def folded(bitmap: bytes, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the one its set would have at the smaller ``width``, in 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, width), axis=0
    )


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts.

    Shingles are compared by their words rather than by hash, so collisions cannot affect the result.
    """
    words = Words(pc.ascii_lower(pa.concat_arrays([left, right])))
    codes, starts, bounds = _pad_short_texts(words, words.codes + 1, shingle_size)
    ngram_size = 1
    while ngram_size < shingle_size:
        step = min(ngram_size, shingle_size - ngram_size)
        codes = factorize_pairs(codes[:-step], codes[step:])
        ngram_size = ngram_size + step
    sides, pair_ids = np.divmod(segment_ids(bounds), len(left))
    packed_keys = np.sort(pair_ids << 33 | codes[starts] << 1 | sides)
    intersection = packed_keys[1:][packed_keys[1:] ^ packed_keys[:-1] == 1]
    union = packed_keys[run_bounds(packed_keys >> 1)[:-1]]
    return np.bincount(intersection >> 33, minlength=len(left)), np.bincount(
        union >> 33, minlength=len(left)
    )


def _pad_short_texts(
    words: Words, values: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts. Return the padded values, the shingle start indices, and per-text offsets into those indices."""
    padded_lengths = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    padded_bounds = lengths_to_bounds(padded_lengths)
    padded = np.zeros(padded_bounds[-1], values.dtype)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = values
    shingle_counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    return (
        padded,
        concat_ranges(padded_bounds[:-1], shingle_counts),
        lengths_to_bounds(shingle_counts),
    )
