"""Fixtures for the corpus operator tests."""

import pytest

from listpulse.llm.queries import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")
