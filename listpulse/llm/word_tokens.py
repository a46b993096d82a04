"""Tokenize whole texts while the tokenizer sees each distinct word only once."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from listpulse.llm.batches import pack_binary, unpack_binary
from listpulse.llm.words import Words

_PROBE_TEXT = "It's a  Test,\nof (two) LINES:\t1, 22. Naïve?! Yes... "
_WORDS_PER_CALL = 200
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Follows every word that is sent to the tokenizer. No word can hold it, as it begins with white space.
_WORD_DELIMITER = "\n|\n"


class WordTokenizer:
    """A ``tokenizers`` model that drops white space, so that a text's ids are those of its words in turn.

    Where the model ignores the case of A to Z, and takes closing punctuation apart from the word before,
    ``Word``, ``word,`` and ``word.`` are also looked up as one.

    Args:
        definition: the content of the tokenizer's JSON file.
        known: a list in which to cache words and their ids, which other instances for the same model may share.
        cache_words: how many words to remember. When there are more, the cache starts afresh.
    """

    def __init__(
        self, definition: str, known: list[pa.RecordBatch], cache_words: int = 1_500_000
    ):
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._known = known
        self._cache_words = cache_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens([_WORD_DELIMITER])
        self._divider = self._tokenizer.token_to_id(_WORD_DELIMITER)

        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        probe = pa.array(_PROBE_TEXT.split())
        if (
            unpack_binary(self._tokenize(probe.to_pylist()))[0].view(np.uint32).tolist()
            != expected
        ):
            raise ValueError(
                "This tokenizer encodes white space, so its words cannot be tokenized one by one"
            )
        parts = list(
            chain(
                *zip(
                    *(part.to_pylist() for part in _normalise_words(probe)), strict=True
                )
            )
        )
        self._simplifies = (
            unpack_binary(self._tokenize(parts))[0].view(np.uint32).tolist() == expected
        )

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all words laid end to end, and the bounds of each word's ids."""
        parts = (
            _normalise_words(words.vocabulary)
            if self._simplifies
            else [words.vocabulary]
        )
        entries = self._entries(pa.concat_arrays(parts).unique())
        found = [
            entries["ids"].take(pc.index_in(part, entries["word"])) for part in parts
        ]
        ids, bounds = unpack_binary(
            pc.binary_join_element_wise(*found, b"").take(words.codes)
        )
        return ids.view(np.uint32), bounds // 4

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        """Return each of some distinct words with its ids, from the cache where possible."""
        if sum(map(len, self._known)) > self._cache_words:
            self._known.clear()
        known = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        hits = known.filter(pc.is_in(known["word"], words))
        unknown = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        fresh = pa.record_batch(
            [unknown, self._tokenize(unknown.to_numpy(zero_copy_only=False).tolist())],
            _CACHE_SCHEMA,
        )
        self._known.extend(filter(len, [fresh]))
        return pa.concat_batches([*hits.to_batches(), fresh])

    def _tokenize(self, words: list[str]) -> pa.Array:
        """Return each word's ids as one binary value. Many words in a text cost far less than a text for each."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        texts = [
            _WORD_DELIMITER.join(words[start : start + _WORDS_PER_CALL])
            + _WORD_DELIMITER
            for start in starts
        ]
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        ends = np.flatnonzero(ids == self._divider)
        return pack_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _normalise_words(words: pa.Array) -> list[pa.Array]:
    """Split each word of Latin letters and closing punctuation in two, with A to Z lowered. Leave others whole."""
    plain = pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,:;!?]*$")
    stems = pc.ascii_rtrim(words, ".,:;!?")
    data, bounds = unpack_binary(words)
    stems = pc.if_else(plain, pc.ascii_lower(stems), words)
    cuts = np.append(
        np.column_stack(
            [bounds[:-1], bounds[:-1] + pc.binary_length(stems).to_numpy()]
        ),
        bounds[-1],
    )
    return [stems, pack_binary(data, cuts)[1::2].view(pa.string())]
