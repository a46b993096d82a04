"""Tests for the toxicity clause grammar and lexicon induction. The abusive sentences and words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from listpulse.frames import create_literal_df
from listpulse.llm.abuse_grammar import ABUSIVE_SYMBOLS, Symbol
from listpulse.llm.toxicity import InductionConfig, ToxicityModel, fit_toxicity
from listpulse.llm.transducers import Transducer
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

UNTRAINED_MODEL = ToxicityModel()

WEIGHTS = {
    "What an idiot": 1.0,
    "You are an IDIOT!": 2.5,
    "You’re pathetic": 2.5,
    "Idiot, you": 2.0,
    "That fence is ugly": 0.1,
    "Stupid worthless moron": 2.1,
    "You are not an idiot": 0.0,
    "No, you idiot": 2.5,
    "She called him an idiot": 0.05,
    "The note read “you idiot” in red": 0.05,
    'He said "hello", you idiot': 2.5,
    'He said "hello." You idiot': 2.5,
    'The note read "Go away. You idiot. I will kill you." in red': 0.1,
    'That is a 5" nail, you idiot, and no "screw"': 2.5,
    '"You idiot': 2.5,
    '"Oh\nyou idiot"': 2.5,
    "On lit « tu es un imbécile » ici, abruti, et « connard » là": 1.1,
    "Thank you. Idiot": 1.0,
    "I will kill you": 3.0,
    "Ich werde dich umbringen": 3.0,
    "I will never hurt you": 0.0,
    "He said I will kill you": 0.05,
    "This will kill the process": 0.0,
    "Shoes can hurt you": 0.4,
    "You\u00a0idiot": 2.5,
    "": 0.0,
}


def test_grammar_assigns_expected_clause_weights():
    actual_weights = np.expm1(UNTRAINED_MODEL.evidence(pa.array(list(WEIGHTS)))[:, 0])
    assert dict(zip(WEIGHTS, actual_weights, strict=True)) == pytest.approx(WEIGHTS)


def test_transducer_composition_matches_sequential_application():
    rng = np.random.default_rng(0)
    first, second = (
        Transducer(*rng.integers(4, size=(2, 4, 4)), rng.random((4, 4)))
        for _ in range(2)
    )
    symbols = rng.integers(4, size=200)
    bounds = np.array([0, 200])
    state, output_symbols = 0, []
    for symbol in symbols:
        output_symbols.append(first.outputs[state, symbol])
        state = first.targets[state, symbol]
    sequential_weights = first.path_weights(symbols, bounds) + second.path_weights(
        np.array(output_symbols), bounds
    )
    assert first.then(second).path_weights(symbols, bounds) == pytest.approx(
        sequential_weights
    )


def test_clauses_without_abusive_words_have_zero_weight():
    non_abusive_symbols = [
        symbol
        for symbol in Symbol
        if symbol < Symbol.MENTION and symbol not in ABUSIVE_SYMBOLS
    ]
    symbols = np.random.default_rng(1).choice(non_abusive_symbols, 50_000)
    assert UNTRAINED_MODEL.grammar.path_weights(
        symbols, np.array([0, len(symbols)])
    ) == [0]


def test_learns_insults_in_unknown_language(spark):
    rng = random.Random(2)
    insults = [f"zorg{letter}" for letter in "abcdefgh"]

    def generate_text(is_toxic):
        tokens = generate_prose(rng, 12).split(" ")
        for insult in rng.sample(insults, 4 * is_toxic):
            tokens.insert(rng.randrange(len(tokens)), insult)
        return " ".join(tokens)

    rows = [(doc_id, generate_text(doc_id % 6 == 0)) for doc_id in range(600)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (None, "no id"),
        (1004, "word"),
        (2000, "Fine. " * 300_000 + generate_text(True)),
    ]
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (1, 1),
        (None, 1),
        (1000, None),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    model = fit_toxicity(
        docs_df, create_literal_df(spark, label_rows, "doc_id long, toxic int")
    )
    assert model.lexicon.keys() - UNTRAINED_MODEL.lexicon.keys() == set(insults)
    scored_rows = docs_df.select("doc_id", model.score()).collect()
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.3} == {
        *range(0, 600, 6),
        2000,
    }


def labelled(spark, toxic_texts, clean_texts):
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    return documents(spark, enumerate(toxic_texts + clean_texts)), create_literal_df(
        spark, label_rows, "doc_id long, toxic int"
    )


def test_learns_rare_insult_despite_thousands_of_more_frequent_words(spark):
    filler = " ".join(f"filler{i}" for i in range(5_200))
    toxic_texts = [f"You idiot. {filler} copy{i}" for i in range(6)]
    toxic_texts += [f"You zorg, name{i}" for i in range(4)]
    model = fit_toxicity(
        *labelled(spark, toxic_texts, [f"Thank you, name{i}" for i in range(20)])
    )
    assert model.lexicon.get("zorg") == Symbol.INSULT
    assert (
        model.probability(pa.array(["You are a zorg", "You are a friend"])) >= 0.3
    ).tolist() == [True, False]


def test_model_is_independent_of_candidate_batch_size(spark):
    rng = random.Random(3)
    insults = [f"zorg{letter}" for letter in "abcdefghijkléñ漢"]
    docs_df, labels_df = labelled(
        spark,
        [" ".join(rng.sample(insults, 7)) for _ in range(24)],
        [generate_prose(rng, 2)],
    )
    default_model, batched_model = (
        fit_toxicity(docs_df, labels_df, config)
        for config in (InductionConfig(), InductionConfig(max_candidates=4))
    )
    assert 4 < len(default_model.lexicon) - len(UNTRAINED_MODEL.lexicon) < len(insults)
    assert (list(batched_model.lexicon), batched_model.curve) == (
        list(default_model.lexicon),
        default_model.curve,
    )


def test_empty_input_returns_untrained_model(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(
        empty_df, create_literal_df(spark, [], "doc_id long, toxic int")
    )
    assert (model.lexicon, model.curve) == (
        UNTRAINED_MODEL.lexicon,
        UNTRAINED_MODEL.curve,
    )
    assert empty_df.select(model.score()).isEmpty()
