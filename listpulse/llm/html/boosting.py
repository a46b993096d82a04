"""Gradient-boosted decision trees that can be evaluated on NumPy arrays within a Spark task.

Spark ML's boosted trees only score DataFrame rows, which would require one row per HTML node and a shuffle to
regroup the nodes by page. These trees are *oblivious*: all tree nodes at a level share the same split,
so evaluating a tree takes a few vectorised comparisons and one table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 16


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: tree count and depth, learning rate, L2 penalty on leaf values, and per-tree sample size."""

    trees: int = 110
    depth: int = 6
    learning_rate: float = 0.25
    ridge: float = 3.0
    rows_per_tree: int = 8_000
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, storing each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton boosting. ``features`` has one row per feature.

        Each tree's splits are chosen on a sample drawn in proportion to gradient magnitude, and its leaf
        values are fitted on all examples.
        """
        rng = np.random.default_rng(config.seed)
        bin_edges = np.array([_bin_thresholds(row) for row in features])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features, strict=True)],
            np.uint8,
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(config.trees):
            probs = 1 / (1 + np.exp(-margins))
            gradients, hessians = labels - probs, probs * (1 - probs)
            inclusion_probs = np.minimum(
                config.rows_per_tree * np.abs(gradients) / np.abs(gradients).sum(), 1
            )
            sampled = np.flatnonzero(rng.random(len(labels)) < inclusion_probs)
            weighted_stats = (
                gradients[sampled] / inclusion_probs[sampled],
                hessians[sampled] / inclusion_probs[sampled],
            )
            split_features, split_bins = _grow_tree(
                binned[:, sampled], *weighted_stats, config
            )
            leaf_ids = _leaf_indices(binned, split_features, split_bins)
            leaf_sums = [
                np.bincount(leaf_ids, values, 2**config.depth)
                for values in (gradients, hessians)
            ]
            leaf_values = (
                config.learning_rate * leaf_sums[0] / (leaf_sums[1] + config.ridge)
            )
            margins += leaf_values[leaf_ids]
            trees.append(
                (split_features, bin_edges[split_features, split_bins], leaf_values)
            )
        return cls(*map(np.array, zip(*trees, strict=True)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each column of ``features``."""
        margins = np.zeros(features.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            margins += leaf_values.take(
                _leaf_indices(features, split_features, thresholds)
            )
        return margins


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: all distinct values if few, else the minimum and quantiles of the values above it."""
    distinct = np.unique(values)
    if len(distinct) < _NUM_BINS:
        return np.pad(distinct, (0, _NUM_BINS - 1 - len(distinct)), "edge")
    quantile_levels = np.arange(1, _NUM_BINS - 1) / (_NUM_BINS - 1)
    return np.append(
        distinct[0],
        np.quantile(values[values > distinct[0]], quantile_levels, method="lower"),
    )


def _leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in zip(split_features, thresholds, strict=True):
        leaf_ids += leaf_ids + (features[feature] > threshold)
    return leaf_ids


def _cumulative_histograms(
    leaf_bin_ids: np.ndarray, values: np.ndarray, num_leaves: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` over the bins, indexed by feature, leaf and bin."""
    histograms = np.array(
        [np.bincount(row, values, num_leaves * _NUM_BINS) for row in leaf_bin_ids]
    )
    return histograms.reshape(len(leaf_bin_ids), num_leaves, _NUM_BINS).cumsum(axis=2)


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """For each level, choose the split feature and bin that maximise the total gain across all leaves."""
    leaf_ids = np.zeros(binned.shape[1], np.int64)
    splits = []
    for level in range(config.depth):
        leaf_bin_ids = binned + leaf_ids * _NUM_BINS
        grad_sums, hess_sums = (
            _cumulative_histograms(leaf_bin_ids, values, 1 << level)
            for values in (gradients, hessians)
        )
        gains = grad_sums**2 / (hess_sums + config.ridge)
        gains += (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + config.ridge
        )
        feature, split_bin = divmod(
            int(gains.sum(axis=1)[:, :-1].argmax()), _NUM_BINS - 1
        )
        leaf_ids += leaf_ids + (binned[feature] > split_bin)
        splits.append((feature, split_bin))
    return np.array(splits).T
