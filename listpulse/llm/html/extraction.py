"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

For each node, the model predicts the log odds that its subtree contains main text. Independent predictions
can be inconsistent, such as keeping a paragraph inside a dropped sidebar, so they are decoded jointly: the
result is the highest-scoring selection in which every selected node's parent is also selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.llm.arrays import run_bounds
from listpulse.llm.batches import (
    chunked_udf,
    iter_chunks,
    pack_binary,
    sanitize_text,
    unpack_binary,
)
from listpulse.llm.corpus import hash_sample
from listpulse.llm.html.boosting import BoostedTrees, BoostingConfig
from listpulse.llm.html.dom import DomForest
from listpulse.llm.html.features import compute_node_features
from listpulse.llm.html.layouts import Layout

_PAGES_PER_TASK = 250


@dataclass(frozen=True)
class Extractor:
    """A fitted main-text extraction model."""

    trees: BoostedTrees

    def main_text(self, html_col: str = "html") -> Column:
        """Return a column with the main text extracted from the HTML in ``html_col``.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a single space
        in document order. Pages are never truncated by length or depth, and malformed markup is handled as
        in a browser. Null or empty pages, and pages without main text, yield an empty string. The result
        does not depend on any other column or row, so duplicate pages yield the same text.
        """
        return chunked_udf(
            lambda pages: pa.array(self.extract(pages.to_pylist())), "string"
        )(sanitize_text(html_col))

    def extract(self, pages: Sequence[str]) -> list[str]:
        """Return the main text of each page."""
        forest = DomForest.parse(pages)
        return get_selected_text(
            forest, decode(forest, self.trees.log_odds(compute_node_features(forest)))
        )


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that includes every selected node's parent.

    Scores are computed bottom-up: a node's score is its log odds plus its children's positive scores.
    A node is dropped if it or a non-root ancestor has a non-positive score. Roots are always selected.
    """
    scores = log_odds.copy()
    bottom_up_order = np.argsort(-forest.depths, kind="stable")
    for start, stop in pairwise(
        run_bounds(forest.depths[bottom_up_order])[:-1].tolist()
    ):
        level_nodes = bottom_up_order[start:stop]
        np.add.at(
            scores, forest.parents[level_nodes], np.maximum(scores[level_nodes], 0)
        )
    return forest.path_counts((scores <= 0) & (forest.depths > 0)) == 0


def get_selected_text(forest: DomForest, selected: np.ndarray) -> list[str]:
    """Return the concatenated text of each page's selected text runs."""
    runs = np.flatnonzero(selected & forest.is_kind("run"))
    is_block_start = np.diff(forest.blocks[runs], prepend=-1) > 0
    parts = [
        " " * needs_space + forest.texts[run]
        for run, needs_space in zip(runs.tolist(), is_block_start.tolist(), strict=True)
    ]
    page_ranges = pairwise(np.searchsorted(runs, forest.roots).tolist())
    return [" ".join("".join(parts[start:stop]).split()) for start, stop in page_ranges]


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> Extractor:
    """Fit an extractor on at most ``max_pages`` pages whose ``html`` labels the main text with ``data-main-text``.

    Raises:
        ValueError: if there are no training pages.
    """
    sample_df = _sample_pages(labelled_pages, max_pages).repartition(
        -(-max_pages // _PAGES_PER_TASK)
    )
    examples = (
        sample_df.mapInArrow(
            _build_training_examples, "key long, features binary, labels binary"
        )
        .toArrow()
        .sort_by("key")
    )
    if not len(examples):
        raise ValueError("There are no pages to learn from")
    features, labels = (
        unpack_binary(examples[name].combine_chunks())[0]
        for name in ("features", "labels")
    )
    return Extractor(
        BoostedTrees.fit(
            features.view(np.float32).reshape(len(labels), -1).T.copy(),
            labels,
            boosting,
        )
    )


def generate_synthetic_pages(
    pages: DataFrame, num_pages: int = 2_000, num_source_pages: int = 100
) -> DataFrame:
    """Generate ``num_pages`` labelled pages for :func:`fit_extractor` by filling random layouts with text from sampled ``pages``."""
    words_udf = chunked_udf(_extract_visible_words, "array<string>")
    word_lists = [
        row[0]
        for row in _sample_pages(pages, num_source_pages)
        .select(words_udf("html"))
        .collect()
        if row[0]
    ] or [[]]

    @F.arrow_udf("string")
    def render_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                Layout(word_lists[seed % len(word_lists)], seed).page()
                for seed in seeds.to_pylist()
            ]
        )

    seeds_df = pages.sparkSession.range(
        num_pages, numPartitions=-(-num_pages // _PAGES_PER_TASK)
    )
    return seeds_df.select(render_pages("id").alias("html"))


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    sample_df = hash_sample(
        pages.select(sanitize_text("html").alias("html")), "html", sample_size
    )
    return sample_df.withColumn("key", F.xxhash64("html"))


def _extract_visible_words(pages: pa.Array) -> pa.Array:
    forest = DomForest.parse(pages.to_pylist())
    return pa.array(
        [text.split() for text in get_selected_text(forest, forest.depths > 0)],
        pa.list_(pa.string()),
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        forest = DomForest.parse(chunk["html"].to_pylist())
        features = compute_node_features(forest)
        contains_main_text = (
            forest.subtree_sums(forest.marked * forest.is_kind("run")) > 0
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "features": pack_binary(
                    features.T.ravel(), len(features) * forest.roots
                ),
                "labels": pack_binary(contains_main_text, forest.roots),
            }
        )
