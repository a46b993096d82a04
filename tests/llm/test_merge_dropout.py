"""Test BPE merge dropout against SentencePiece and with lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from listpulse.frames import create_literal_df
from listpulse.llm.merge_dropout import DropoutConfig, decode, encode, encode_texts
from listpulse.llm.piece_vocabulary import PieceVocabulary
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

RNG = random.Random(0)
PARTS = [
    " ",
    " ",
    "   ",
    "\n",
    "the",
    "inter",
    "national",
    "ization",
    "=",
    "==",
    "42",
    "é",
    "漢",
    "🙂",
    "<s>",
    "<0x41>",
]
TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    " " * 200,
    "ab" * 300,
    generate_prose(RNG, 50),
]
TEXTS += ["".join(RNG.choices(PARTS, k=RNG.randrange(40))) for _ in range(200)]


@pytest.fixture(scope="module")
def encoded(piece_model):
    vocabulary = PieceVocabulary(piece_model)
    return lambda dropout: encode_texts(
        vocabulary, dropout, pa.array(TEXTS), np.arange(len(TEXTS)) << 24
    ).to_pylist()


def test_matches_sentencepiece_without_dropout(encoded, piece_model):
    assert encoded(DropoutConfig(rate=0)) == SentencePieceProcessor(
        model_file=piece_model
    ).encode(TEXTS)


def test_lockstep_and_heap_encoders_drop_the_same_merges(encoded):
    assert encoded(DropoutConfig(0.3, lockstep_length=0)) == encoded(DropoutConfig(0.3))


def test_segmentations_vary_with_rate_and_seed_and_decode_losslessly(
    encoded, piece_model
):
    variants = [
        encoded(dropout)
        for dropout in (
            DropoutConfig(0),
            DropoutConfig(0.1),
            DropoutConfig(0.5),
            DropoutConfig(1),
            DropoutConfig(0.1, 7),
        )
    ]
    token_counts = [sum(map(len, ids)) for ids in variants]
    assert (
        token_counts[0] < token_counts[1] < token_counts[2] < token_counts[3]
        and variants[1] != variants[4]
    )
    assert all(
        SentencePieceProcessor(model_file=piece_model).decode(ids) == TEXTS
        for ids in variants
    )


def test_round_trip_is_lossless_regardless_of_partitioning(spark, piece_model):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a▁b ▁", "\U0010ffff�", generate_prose(RNG, 20_000)]
        ),
        (None, "no id"),
        (4, "word"),
    ]
    docs = documents(spark, rows)
    encoded_df = encode(docs, piece_model)
    encoded_rows = collect_sorted_rows(encoded_df)
    assert encoded_rows == collect_sorted_rows(
        encode(docs.repartition(2), piece_model)
    ) and all(lossless for _, _, lossless in encoded_rows)
    assert_rows_equal(
        decode(encoded_df, piece_model), [(doc_id, text or "") for doc_id, text in rows]
    )
    assert encode(documents(spark, []), piece_model).isEmpty()


def test_decode_handles_null_special_and_invalid_token_ids(spark, piece_model):
    rows = [(1, None), (2, [1, None, -5, 10**6, 2]), (3, [3 + 0xFF])]
    decoded_df = decode(
        create_literal_df(spark, rows, "doc_id long, token_ids array<int>"), piece_model
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, ""), (3, "�")])
