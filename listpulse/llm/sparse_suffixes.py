"""Repeat detection using a word-level sparse suffix array.

A *window* is an n-gram of ``window_words`` words, and a *seed* is an n-gram of ``seed_words``. A window's
minimiser is its seed with the smallest hash (the leftmost on ties), and only suffixes that start at a
minimiser are sampled. Equal windows have the same minimiser at the same offset, so every repeated window
can be found by extending a match between sampled suffixes to the right and to the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from listpulse.llm.arrays import ngram_hashes, factorize_pairs, run_bounds
from listpulse.llm.words import Words


@dataclass(frozen=True)
class Minimisers:
    """The sampled suffixes. Positions are word indices across all texts in the chunk.

    Attributes:
        positions: start position of each suffix.
        seeds: hash of each suffix's leading words.
        first, stop: word range covered by the consecutive windows that have this minimiser.
    """

    positions: np.ndarray
    seeds: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    @classmethod
    def of(cls, words: Words, window_words: int, seed_words: int) -> Minimisers:
        """Select the minimiser of every window in the texts."""
        seeds = ngram_hashes(words.hashes(), seed_words)
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost seed.
        min_keys = seeds << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
        seeds_covered = 1
        seeds_per_window = window_words - seed_words + 1
        while seeds_covered < seeds_per_window:
            step = min(seeds_covered, seeds_per_window - seeds_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            seeds_covered = seeds_covered + step
        window_starts = words.gram_starts(window_words)
        window_minimisers = min_keys[window_starts].astype(np.uint32).astype(np.int64)
        runs = run_bounds(window_minimisers)
        positions = window_minimisers[runs[:-1]]
        return cls(
            positions,
            seeds[positions].view(np.int64),
            window_starts[runs[:-1]],
            window_starts[runs[1:] - 1] + window_words,
        )


@dataclass(frozen=True)
class SuffixMatches:
    """Boolean matrices indexed by suffix (row) and by how many words before it a window starts (column).

    Attributes:
        owned: the suffix is the window's minimiser.
        repeated: another suffix has the same window.
        later: an earlier suffix has the same window.
    """

    owned: np.ndarray
    repeated: np.ndarray
    later: np.ndarray


def match_suffixes(
    contexts: Words,
    left_lengths: np.ndarray,
    group_ids: np.ndarray,
    ranks: np.ndarray,
    window_words: int,
) -> SuffixMatches:
    """Find equal windows within each group by sorting suffixes, comparing neighbours and extending matches.

    Args:
        contexts: for each suffix, the words of all windows that have it as their minimiser.
        left_lengths: number of context words before each suffix.
        group_ids: small integer ids; only suffixes in the same group are compared.
        ranks: corpus order of the suffixes. Equal ranks denote the same occurrence.
        window_words: number of words per window.
    """
    suffix_starts = contexts.bounds[:-1] + left_lengths
    right_lengths = contexts.counts - left_lengths
    word_indices = np.arange(window_words)
    prefixes = np.where(
        word_indices < right_lengths[:, None],
        contexts.codes.take(suffix_starts[:, None] + word_indices, mode="clip"),
        -1,
    )
    sort_keys = np.column_stack([group_ids, prefixes]).astype(np.int32)
    order = np.argsort(
        sort_keys.view(f"V{sort_keys.shape[1] * sort_keys.itemsize}").ravel()
    )

    # Extend right: longest common prefix (LCP) with the previous suffix, in words, or -1 at a group boundary.
    prefix_matches = np.logical_and.accumulate(
        sort_keys[order[1:]] == sort_keys[order[:-1]], axis=1
    )
    lcp = np.append(-1, prefix_matches.sum(axis=1) - 1)

    suffix_starts = suffix_starts[order]
    left_lengths = left_lengths[order]
    right_lengths = right_lengths[order]
    ranks = ranks[order]
    matches = SuffixMatches(*np.zeros((3, len(order), left_lengths.max() + 1), bool))
    active_rows = np.arange(len(order))
    left_codes = np.zeros(len(order), np.int64)
    for offset in range(left_lengths.max() + 1):
        if offset:
            # Extend left one word at a time: equal codes mean that the preceding ``offset`` words are equal.
            active_rows = active_rows[left_lengths[active_rows] >= offset]
            left_codes[active_rows] = factorize_pairs(
                left_codes[active_rows],
                contexts.codes[suffix_starts[active_rows] - offset],
            )
        rows = active_rows[right_lengths[active_rows] >= window_words - offset]
        lcp_intervals = np.cumsum(lcp < window_words - offset)
        window_ids = factorize_pairs(lcp_intervals[rows], left_codes[rows])
        min_ranks = np.full(len(rows), ranks.max())
        max_ranks = np.zeros(len(rows), np.int64)
        np.minimum.at(min_ranks, window_ids, ranks[rows])
        np.maximum.at(max_ranks, window_ids, ranks[rows])
        matches.owned[order[rows], offset] = True
        matches.repeated[order[rows], offset] = (min_ranks < max_ranks)[window_ids]
        matches.later[order[rows], offset] = min_ranks[window_ids] < ranks[rows]
    return matches
