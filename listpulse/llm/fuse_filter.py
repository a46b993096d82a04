"""A static approximate membership filter for 64-bit keys, using about nine bits per key.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). Each key maps to one
slot in each of three adjacent segments of a table, and the bytes in those slots XOR to its fingerprint.
There are no false negatives, and the false positive rate is 1/256.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from listpulse.llm.arrays import hash_to_range, hash64


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter: the fingerprint table and the parameters that map keys to its slots."""

    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper, for three slots per key.
        segment_length = min(2 ** int(math.log(size, 3.33) + 2.25), 2**18)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(size * size_factor / segment_length), 3)
        for seed in itertools.count():
            # Peeling rarely fails. If it does, retry with a new seed, adding a segment after every four failures.
            candidate = cls(
                seed,
                segment_length,
                np.zeros((num_segments + seed // 4) * segment_length, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        slots, key_fingerprints = self._locate(keys)
        return (
            np.bitwise_xor.reduce(self.fingerprints[slots], axis=1) == key_fingerprints
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash64(keys, self.seed)
        first_segment = hash_to_range(
            hashes, len(self.fingerprints) // self.segment_length - 2
        )
        offsets = (hash64(hashes).view(np.int64)[:, None] >> np.array([0, 20, 40])) & (
            self.segment_length - 1
        )
        return (
            first_segment[:, None] + np.arange(3)
        ) * self.segment_length + offsets, hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if peeling fails."""
        slots, key_fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        key_index_sums = np.zeros_like(key_counts)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(3))
        peel_rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(
                self.fingerprints[slots[peeled]], axis=1
            )
            self.fingerprints[assigned_slots] = (
                key_fingerprints[peeled] ^ other_slots_xor
            )
        return True
