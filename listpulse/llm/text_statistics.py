"""Document-level features that distinguish prose from low-quality text in any space-delimited language.

Each feature is transformed to be closer to normally distributed: counts with a log transform, and
proportions with the arcsine square root transform, which also stabilizes their variance. Proportions
use a smoothed denominator so that very short texts cannot produce extreme values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listpulse.llm.arrays import ngram_hashes, run_bounds, segment_sums
from listpulse.llm.batches import unpack_binary
from listpulse.llm.words import Words, byte_mask

STATISTIC_NAMES = (
    "words",
    "word_length",
    "short_words",
    "words_without_letters",
    "upper_case_words",
    "words_with_digits",
    "words_with_symbols",
    "words_with_exclamations",
    "sentence_ends",
    "commas",
    "stutters",
    "repeated_words",
    "repeated_triples",
)

_SMOOTHING_WORDS = 8
_LETTER_BYTES = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in the order of :data:`STATISTIC_NAMES`."""
    words = Words(texts)
    text_ids = words.text_numbers()
    codes = words.codes
    vocab_bytes, vocab_bounds = unpack_binary(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def contains_any(byte_set: bytes) -> np.ndarray:
        return segment_sums(byte_mask(vocab_bytes, byte_set), vocab_bounds) > 0

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[codes], words.bounds)

    def count_duplicates(value_text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        packed_keys = np.sort(value_text_ids << 40 | values & (2**40 - 1))
        return np.bincount(
            np.delete(packed_keys, run_bounds(packed_keys)[:-1]) >> 40,
            minlength=len(texts),
        )

    trigram_starts = words.gram_starts(3)
    bigram_starts = words.gram_starts(2)
    counts = np.column_stack(
        [
            sum_per_text(lengths <= 3),
            sum_per_text(~contains_any(_LETTER_BYTES)),
            sum_per_text(
                pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
                & (lengths > 1)
            ),
            sum_per_text(contains_any(b"0123456789")),
            sum_per_text(contains_any(b"#$%&*<=>@\\^_`{|}~")),
            sum_per_text(contains_any(b"!")),
            sum_per_text(byte_mask(vocab_bytes[vocab_bounds[1:] - 1], b".?")),
            sum_per_text(byte_mask(vocab_bytes[vocab_bounds[1:] - 1], b",;:")),
            np.bincount(
                text_ids[
                    bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]]
                ],
                minlength=len(texts),
            ),
            count_duplicates(text_ids, codes),
            count_duplicates(
                text_ids[trigram_starts],
                ngram_hashes(words.hashes(), 3)[trigram_starts].view(np.int64),
            ),
        ]
    )
    proportions = np.arcsin(
        np.sqrt(counts / (words.counts[:, None] + _SMOOTHING_WORDS))
    )
    mean_log_word_length = sum_per_text(np.log1p(lengths)) / np.maximum(words.counts, 1)
    return np.column_stack([np.log1p(words.counts), mean_log_word_length, proportions])
