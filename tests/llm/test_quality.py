"""Tests for the quadratic discriminant quality model against the reference formula and on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from listpulse.frames import create_literal_df
from listpulse.llm.quality import QualityModel, ShrinkageConfig, fit_quality_model
from listpulse.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, words


def generate_corrupted_text(rng):
    """Generate synthetic low-quality text by corrupting random words."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}$$$",
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} " * 20,
        ]
    )
    return " ".join(map(corrupt_word, words(rng, rng.randint(30, 200))))


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            compute_text_statistics(pa.array(["", "go go go go, NOW! 42 $ é."]))[1],
            strict=True,
        )
    )
    counts = {name: round(16 * np.sin(value) ** 2) for name, value in stats.items()}
    assert stats["words"] == pytest.approx(np.log(9))
    assert [counts[name] for name in STATISTIC_NAMES[2:]] == [
        7,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        0,
    ]


def test_probabilities_match_gaussian_densities_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    features = (
        rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)) * (2 - labels[:, None])
        + labels[:, None]
    )
    scatter_matrices = [
        np.cov(features[labels == label].T, bias=True) * (labels == label).sum()
        for label in (0, 1)
    ]
    densities = []
    for label, scatter in enumerate(scatter_matrices):
        class_features = features[labels == label]
        blended_covariance = (scatter + 10 * sum(scatter_matrices) / 300) / (
            len(class_features) + 10
        )
        covariance = 0.8 * blended_covariance + np.diag(
            0.2 * features.var(axis=0) + 0.01
        )
        centered = features - class_features.mean(axis=0)
        squared_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        densities.append(
            (len(class_features) + 1)
            * np.exp(-squared_mahalanobis / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    model = QualityModel.estimate(
        features, labels, ShrinkageConfig(pooled_rows=10, diagonal=0.2, floor=0.01)
    )
    assert model.probability(features) == pytest.approx(densities[1] / sum(densities))


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            (
                generate_prose(rng, rng.randint(3, 40))
                if doc_id % 5
                else generate_corrupted_text(rng)
            ),
        )
        for doc_id in range(400)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 20_000)], start=1000),
        (None, "no id"),
        (1004, "word"),
    ]
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (1000, None),
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    model = fit_quality_model(
        docs_df,
        create_literal_df(spark, label_rows, "doc_id long, quality int"),
        max_rows=150,
    )
    scored_rows = docs_df.select("doc_id", model.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == (doc_id % 5 > 0) for doc_id in range(200, 400)]
        )
        >= 0.99
    )
    assert (
        scores[1000] == scores[1001] and len(set(scored_rows)) == len(scored_rows) - 1
    )


def test_score_falls_back_to_prior_when_a_class_is_missing(spark):
    labels_df = create_literal_df(spark, [(1, 1)], "doc_id long, quality int")
    docs_df = documents(spark, [(1, "some text")])
    empty_df = documents(spark, [])
    assert docs_df.select(fit_quality_model(empty_df, labels_df).score()).first()[
        0
    ] == pytest.approx(1 / 2)
    assert docs_df.select(fit_quality_model(docs_df, labels_df).score()).first()[
        0
    ] == pytest.approx(2 / 3)
