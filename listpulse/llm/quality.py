"""Document quality classifier using regularised quadratic discriminant analysis on text statistics.

Good and poor documents are each modelled as a multivariate normal over the :mod:`text_statistics` features.
As in Friedman, "Regularized Discriminant Analysis" (1989), each class's covariance is shrunk towards the
pooled one, and then towards a diagonal. The Cholesky factors are computed and inverted once, when the
model is fitted, so a Mahalanobis distance costs one small matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.llm.batches import chunked_udf, lists, sanitize_text
from listpulse.llm.corpus import sample_labelled_documents
from listpulse.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics


@dataclass(frozen=True)
class ShrinkageConfig:
    """Regularisation settings for the class covariances.

    Attributes:
        pooled_rows: the weight of the pooled covariance, as a pseudo-count of rows in each class.
        diagonal: the weight of the diagonal target, which holds each feature's variance over both classes.
        floor: a variance added to every feature, so that one that was constant in training cannot dominate.
    """

    pooled_rows: float = 5.0
    diagonal: float = 0.05
    floor: float = 4e-3

    def __post_init__(self) -> None:
        if self.pooled_rows <= 0 or self.floor <= 0 or not 0 <= self.diagonal <= 1:
            raise ValueError(
                "pooled_rows and floor must be positive, and diagonal must lie between 0 and 1"
            )


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian parameters of a class: mean, inverse Cholesky factor, and log prior minus half the log determinant."""

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the joint log density of the class and each row, up to a constant shared by all classes."""
        whitened = np.einsum("nd,ed->ne", features - self.mean, self.whitening)
        return self.offset - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier holding the fitted densities of poor and good documents."""

    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def estimate(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        shrinkage: ShrinkageConfig = ShrinkageConfig(),
    ) -> QualityModel:
        """Fit both class densities. If either class has no rows, every score falls back to the prior."""
        class_features = [features[labels == label] for label in (0, 1)]
        priors = [(len(rows) + 1) / (len(labels) + 2) for rows in class_features]
        num_features = features.shape[1]
        if not all(map(len, class_features)):
            return cls(
                *(
                    ClassDensity(
                        np.zeros(num_features),
                        np.zeros((num_features, num_features)),
                        np.log(prior),
                    )
                    for prior in priors
                )
            )
        scatters = [len(rows) * np.cov(rows.T, bias=True) for rows in class_features]
        pooled_cov = sum(scatters) / len(labels)
        diagonal_cov = np.diag(features.var(axis=0))
        densities = []
        for rows, scatter, prior in zip(class_features, scatters, priors, strict=True):
            shrunk_cov = (scatter + shrinkage.pooled_rows * pooled_cov) / (
                len(rows) + shrinkage.pooled_rows
            )
            covariance = (
                shrunk_cov
                + shrinkage.diagonal * (diagonal_cov - shrunk_cov)
                + shrinkage.floor * np.eye(num_features)
            )
            cholesky_factor = np.linalg.cholesky(covariance)
            offset = np.log(prior) - np.log(cholesky_factor.diagonal()).sum()
            densities.append(
                ClassDensity(rows.mean(axis=0), np.linalg.inv(cholesky_factor), offset)
            )
        return cls(*densities)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the text in ``text_col`` is of good quality.

        The score depends only on the full, untruncated text, so identical texts get identical scores.
        A null text is scored as the empty string, whose features are all 0.
        """
        return chunked_udf(
            lambda texts: pa.array(self.probability(compute_text_statistics(texts))),
            "double",
        )(sanitize_text(text_col))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    shrinkage: ShrinkageConfig = ShrinkageConfig(),
) -> QualityModel:
    """Fit a model on at most ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Null ids and labels are ignored, and duplicate texts count once per label. If there are no labelled
    documents, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return lists(
            compute_text_statistics(texts).ravel(),
            len(STATISTIC_NAMES) * np.arange(len(texts) + 1),
        )

    features_col = chunked_udf(extract_features, "array<double>")(F.col("text")).alias(
        "statistics"
    )
    labelled_features = sample_labelled_documents(
        docs, labels, "quality", max_rows
    ).select("text_key", "label", features_col)
    sample = (
        labelled_features.distinct()
        .orderBy("text_key", "label")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return QualityModel.estimate(features, sample["label"].to_numpy(), shrinkage)
