"""NumPy helpers for hashing and for ragged arrays (variable-length sequences stored in one flat array).

Sequences are delimited by an offsets array, ``bounds``: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# The increment, shifts and multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return unsigned 64-bit hashes of integers. Each ``seed`` selects a different bijective hash function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _SPLITMIX_GAMMA % 2**64)
    for shift, multiplier in _SPLITMIX_ROUNDS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash64_scalar(value: int, seed: int = 0) -> int:
    """Hash a single integer like :func:`hash64`, without the overhead of an array."""
    mixed = (value + (seed + 1) * _SPLITMIX_GAMMA) % 2**64
    for shift, multiplier in _SPLITMIX_ROUNDS:
        mixed = (mixed ^ mixed >> shift) * multiplier % 2**64
    return mixed ^ mixed >> 31


def hash_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to integers from 0 to ``limit - 1``, using their upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(limit) >> np.uint64(32)).view(
        np.int64
    )


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position. N-grams at the end are truncated."""
    ngrams = hashes.copy()
    for offset in range(1, min(length, len(hashes))):
        ngrams[:-offset] *= np.uint64(_SPLITMIX_GAMMA)
        ngrams[:-offset] += hashes[offset:]
    return hash64(ngrams)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign zero-based codes to the distinct pairs from two arrays of small non-negative integers."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of sequences with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty. Booleans are summed as integers."""
    totals = np.zeros(
        len(bounds) - 1, values.dtype if values.dtype.itemsize == 8 else np.int64
    )
    non_empty = bounds[:-1] < bounds[1:]
    totals[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values of all arrays. Several times faster than ``np.union1d``."""
    values = np.sort(np.concatenate(arrays))
    return values[run_bounds(values)[:-1]]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )
