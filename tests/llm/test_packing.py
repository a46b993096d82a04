"""Tests for sequence packing against exhaustive search and full-text tokenization."""

import random
from itertools import groupby, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listpulse.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from listpulse.llm.queries import resolve_tokenizer_path
from listpulse.llm.word_tokens import WordTokenizer
from listpulse.llm.words import Words
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_optimal(seed):
    rng, window = random.Random(seed), 10
    positions = np.cumsum([0, *rng.choices(range(1, 8), k=10)]).tolist()
    penalties = dict(zip(positions, [0, *rng.choices([0, 3, 14], k=9), 0], strict=True))

    def compute_cost(cuts):
        return sum(
            window - (b - a) + penalties[b] if b - a <= window else 10**6
            for a, b in pairwise(cuts)
        )

    candidate_cuts = (
        [p for p, is_cut in zip(positions, (1, *cut_mask, 1)) if is_cut]
        for cut_mask in product((0, 1), repeat=9)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), window)
    ) == min(map(compute_cost, candidate_cuts))


def test_cached_word_tokenization_matches_full_text_tokenization(word_tokenizer):
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    fragments = [
        *" \n|.,!?'É×ßİ1\u0301\u00a0\u2003\x1c漢",
        "'S",
        "'ll",
        "Word",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    tokenizer = WordTokenizer(
        Path(word_tokenizer).read_text(encoding="utf-8"), [], cache_words=3000
    )
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)
        ]
        words = Words(pa.array(texts))
        token_ids, bounds = tokenizer.encode(words)
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, bounds[words.bounds[1:-1]])
        ] == expected


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(
            Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(
                encoding="utf-8"
            ),
            [],
        )


def test_splits_at_sentence_boundary_only_when_saved_padding_exceeds_penalty(
    spark, word_tokenizer
):
    docs_df = documents(spark, [(1, "a b c"), (2, "a b. a b c."), (3, "a b")])

    def pack_with_penalty(penalty):
        packed_df = pack_documents(
            docs_df, word_tokenizer, PackingConfig(window=8, sentence_penalty=penalty)
        )
        return packed_df.select("doc_id", "start", "length", "sequence_id", "offset")

    assert_rows_equal(
        pack_with_penalty(7),
        [(1, 0, 4, 0, 0), (2, 0, 3, 0, 4), (2, 3, 5, 1, 0), (3, 0, 3, 1, 5)],
    )
    assert_rows_equal(
        pack_with_penalty(9), [(1, 0, 4, 0, 0), (2, 0, 8, 1, 0), (3, 0, 3, 2, 0)]
    )


@pytest.mark.parametrize(
    "packing",
    [PackingConfig(), PackingConfig(window=50, shard_bytes=20_000, horizon_tokens=1)],
)
def test_sequences_contain_every_token_once_and_in_order(
    spark, configure, word_tokenizer, packing
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΟΣ e ́ a b it's<|endoftext|>x \x1c",
        generate_prose(rng, 3000),
    ]
    texts += [generate_prose(rng, rng.randint(1, 20)) for _ in range(120)]
    rng.shuffle(texts)
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    packed_df = pack_documents(docs_df, word_tokenizer, packing)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert np.frombuffer(
        b"".join(piece.token_ids for piece in pieces), "<u4"
    ).tolist() == sum(expected, [])
    for piece in pieces:
        expected_ids = expected[piece.doc_id]
        assert (
            np.frombuffer(piece.token_ids, "<u4").tolist()
            == expected_ids[piece.start : piece.start + piece.length]
            != []
        )
        assert piece.doc_tokens == len(expected_ids)
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total_length = np.cumsum([0, *(piece.length for piece in sequence)])
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= packing.window
    if packing == PackingConfig():
        assert len(sequences) <= sum(map(len, expected)) * 1.01 / packing.window + 1
    else:
        assert collect_sorted_rows(
            pack_documents(docs_df.repartition(2), word_tokenizer, packing)
        ) == collect_sorted_rows(packed_df)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, word_tokenizer
):
    a, b = (
        Tokenizer.from_file(word_tokenizer).encode("a b", add_special_tokens=False).ids
    )
    config = PackingConfig(window=8)
    docs_df = documents(spark, [(1, "a b"), (2, None), (3, "b"), (4, "b a a")])
    sequences_df = build_padded_sequences(
        pack_documents(docs_df, word_tokenizer, config).repartition(3),
        config,
        pad_id=300,
    )
    actual = [
        (row.length, np.frombuffer(row.token_ids, "<u4").tolist(), row.pieces)
        for row in sequences_df.orderBy("sequence_id").collect()
    ]
    assert actual == [
        (6, [a, b, 2, 2, b, 2, 300, 300], [(0, 1, 0), (3, 2, 0), (4, 3, 0)]),
        (4, [b, a, a, 2], [(0, 4, 0)]),
    ]


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    pieces_df = pack_documents(documents(spark, []), word_tokenizer)
    assert pieces_df.isEmpty() and build_padded_sequences(pieces_df).isEmpty()
