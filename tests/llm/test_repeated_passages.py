"""Tests for passage deduplication with a sparse suffix array against a brute-force count of all word n-grams."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from listpulse.llm.repeated_passages import PassageConfig, remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words


def brute_force(rows, min_words):
    texts = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    matches_by_doc = {
        doc_id: list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in sorted(texts.items())
    }
    words_by_doc = {
        doc_id: [match[0] for match in matches]
        for doc_id, matches in matches_by_doc.items()
    }
    ngrams_by_doc = {
        doc_id: list(zip(*(doc_words[offset:] for offset in range(min_words))))
        for doc_id, doc_words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    seen = set()
    results = {}
    for doc_id, matches in matches_by_doc.items():
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            repeated.update(
                range(start, start + min_words) if counts[ngram] > 1 else ()
            )
            removed.update(range(start, start + min_words) if ngram in seen else ())
            seen.add(ngram)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(matches)), removed.__contains__)
            if is_removed
        ]
        spans, text = [
            (matches[run[0]].start(), matches[run[-1]].end()) for run in runs
        ], texts[doc_id]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results[doc_id] = (
            doc_id,
            len(matches),
            len(repeated),
            len(removed),
            spans,
            text,
        )
    return [results[doc_id] for doc_id, _ in rows if doc_id is not None]


def test_removes_repeats_of_50_words_but_not_49(spark):
    passage_words = [f"w{i}" for i in range(50)]
    full_passage = " ".join(passage_words)
    short_passage = " ".join(passage_words[1:])
    result_df = remove_repeated_passages(
        documents(
            spark,
            [
                (3, f"é {full_passage} end"),
                (1, f"first {full_passage}"),
                (2, short_passage),
            ],
        )
    )
    expected = [
        (1, 51, 50, 0, [], f"first {full_passage}"),
        (2, 49, 0, 0, [], short_passage),
        (3, 52, 50, 50, [(2, 2 + len(full_passage))], "é  end"),
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("share_rows", [2, 1024])
def test_overlapping_excerpts_match_brute_force(spark, share_rows):
    rng = random.Random(share_rows)
    source_words = words(rng, 200)
    long_doc_words = words(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join(long_doc_words[-60:]),
        " ".join(source_words[:30] * 5),
    ]
    for _ in range(60):
        start = rng.randrange(150)
        excerpt = source_words[start : start + rng.randint(40, 70)]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                words(rng, rng.randrange(40)) + excerpt + words(rng, 9)
            )
        )
    rng.shuffle(texts)
    unrelated_text = " ".join(words(rng, 80))
    rows = [
        *enumerate(texts, start=-9),
        (500, unrelated_text),
        (500, unrelated_text),
        (None, unrelated_text),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageConfig(share_rows=share_rows)
    )
    assert_rows_equal(result_df, brute_force(rows, 50))


@pytest.mark.parametrize(
    "passages", [PassageConfig(12, 2, 40), PassageConfig(11, 11, 3)]
)
def test_two_word_vocabulary_matches_brute_force(spark, passages):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), passages),
        brute_force(rows, passages.min_words),
    )


def test_different_texts_with_same_doc_id_get_separate_spans(spark):
    rows = [(1, "a b c d"), (2, "x a b c d"), (2, "y")]
    result_df = remove_repeated_passages(documents(spark, rows), PassageConfig(4, 2))
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(1, "a b c d"), (2, "x "), (2, "y")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
