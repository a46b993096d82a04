"""Compute model features for each DOM node from its subtree, markup, ancestors, siblings and page."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from listpulse.llm.arrays import segment_ids, segment_sums
from listpulse.llm.batches import unpack_binary
from listpulse.llm.html.dom import HINT_KEYWORDS, TAGS_BY_KIND, DomForest
from listpulse.llm.words import WHITE_SPACE, byte_mask

_BOILERPLATE_KINDS = ("header", "footer", "nav", "aside", "form")


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    page_starts = forest.roots[:-1]
    page_ids = segment_ids(forest.roots)
    root = page_starts[page_ids]
    parents = forest.parents
    node_ids = np.arange(len(page_ids))

    text_bytes, bounds = unpack_binary(pa.array(forest.texts, pa.string()))
    own_length = np.diff(bounds) - segment_sums(
        byte_mask(text_bytes, WHITE_SPACE), bounds
    )
    text_length = forest.subtree_sums(own_length)
    subtree_size = forest.stops - node_ids
    link_density = np.minimum(forest.subtree_sums(forest.linked) / (text_length + 1), 1)
    page_fraction = text_length / (text_length[root] + 1)
    text_offset = np.cumsum(own_length) - own_length
    subtree_features = [
        text_length,
        subtree_size,
        text_length / subtree_size,
        link_density,
        forest.subtree_sums(segment_sums(byte_mask(text_bytes, b".,!?"), bounds))
        / (text_length + 1),
        forest.subtree_sums(forest.controls),
        forest.subtree_sums(forest.is_kind("paragraph")),
        page_fraction,
        (text_offset - text_offset[root]) / (text_length[root] + 1),
    ]

    # An element is treated as boilerplate if its tag or hints suggest so. Pages also use such names on
    # wrappers around the article, so elements that contain the page's best title candidate are excluded.
    hint_masks = [forest.hints >> bit & 1 == 1 for bit in range(len(HINT_KEYWORDS))]
    tag_masks = [forest.is_kind(kind) for kind in _BOILERPLATE_KINDS]
    is_boilerplate = np.logical_or.reduce([*tag_masks, *hint_masks[1:]])
    is_landmark = forest.is_kind("article") | forest.is_kind("main")
    is_header = forest.is_kind("header") | hint_masks[list(HINT_KEYWORDS).index("top")]
    title = _find_title_nodes(
        forest,
        is_boilerplate & ~is_header,
        is_header,
        is_landmark | hint_masks[0],
        link_density,
    )[page_ids]
    contains_title = (node_ids <= title) & (title < forest.stops) & (title > root)
    boilerplate_depth = forest.path_counts(is_boilerplate & ~contains_title)
    content_length = forest.subtree_sums(
        np.maximum(own_length - forest.linked, 0) * (boilerplate_depth == 0)
    )
    content_fraction = content_length / (content_length[root] + 1)
    markup_features = [
        *(forest.is_kind(kind) for kind in TAGS_BY_KIND),
        *(
            forest.path_counts(mask & ~contains_title)
            for mask in (*tag_masks, *hint_masks[1:])
        ),
        *(
            forest.path_counts(mask)
            for mask in (
                forest.is_kind("article"),
                is_landmark,
                hint_masks[0],
                is_boilerplate,
            )
        ),
        *(
            forest.subtree_sums(mask & (boilerplate_depth == 0)) > 0
            for mask in (is_landmark, hint_masks[0])
        ),
        forest.path_counts(is_boilerplate & ~contains_title & (page_fraction < 0.5)),
        forest.subtree_sums(forest.is_kind("article") & (boilerplate_depth == 0))[root]
        > 0,
        boilerplate_depth,
        content_fraction,
        content_length / (text_length + 1),
        content_length[root],
    ]

    # The top candidate is the element with the most non-boilerplate, non-link text directly in it or in its children.
    run_scores = np.where(forest.is_kind("run"), content_length, 0)
    scores = np.bincount(parents, run_scores, len(page_ids)) + 0.99 * np.bincount(
        parents[parents], run_scores, len(page_ids)
    )
    top_candidate = _argmax_per_page(forest, scores * ~forest.is_kind("paragraph"))[
        page_ids
    ]
    contains_candidate = (node_ids <= top_candidate) & (top_candidate < forest.stops)
    candidate_common_ancestors = forest.path_counts(contains_candidate)
    title_common_ancestors = forest.path_counts(contains_title)
    position_features = [
        forest.depths,
        contains_title,
        np.sign(node_ids - title) * (title > root),
        forest.path_counts(node_ids == title) * (title > root),
        forest.depths - title_common_ancestors,
        forest.depths[title] - title_common_ancestors,
        contains_candidate,
        np.sign(node_ids - top_candidate),
        forest.depths - candidate_common_ancestors,
        forest.depths[top_candidate] - candidate_common_ancestors,
        forest.path_counts(
            forest.is_kind("box") & ~contains_candidate & ~contains_title
        ),
        forest.path_counts((link_density > 0.5) & ~contains_candidate),
        forest.path_counts(
            (forest.subtree_sums(forest.controls) > 0) & ~contains_candidate
        ),
    ]

    child_counts = np.bincount(parents, node_ids != root, len(page_ids))
    sibling_group = parents * len(TAGS_BY_KIND) + forest.kinds
    same_kind_counts = np.bincount(sibling_group)[sibling_group]
    sibling_features = [
        child_counts,
        child_counts[parents],
        same_kind_counts,
        np.bincount(sibling_group, text_length)[sibling_group] / same_kind_counts,
        text_length / (text_length[parents] + 1),
        (node_ids - parents) / subtree_size[parents],
        *(
            values[parents]
            for values in (
                forest.kinds,
                link_density,
                content_fraction,
                text_length / subtree_size,
            )
        ),
        *(
            values[parents[parents]]
            for values in (forest.kinds, link_density, content_fraction)
        ),
    ]
    return np.array(
        [*subtree_features, *markup_features, *position_features, *sibling_features],
        np.float32,
    )


def _find_title_nodes(
    forest: DomForest,
    is_boilerplate: np.ndarray,
    is_header: np.ndarray,
    is_content: np.ndarray,
    link_density: np.ndarray,
) -> np.ndarray:
    """Return the index of each page's most likely article title, falling back to the page root.

    Candidates are ``h1`` elements, and lower-level headings that are directly inside a header and outside boilerplate.
    """
    in_boilerplate, in_header, in_content = (
        forest.path_counts(mask) > 0 for mask in (is_boilerplate, is_header, is_content)
    )
    is_header_subheading = (
        forest.is_kind("heading") & is_header[forest.parents] & ~in_boilerplate
    )
    scores = (
        4.0
        + in_content
        - in_boilerplate
        - 0.5 * in_header
        - link_density
        - 0.4 * is_header_subheading
    )
    return _argmax_per_page(
        forest, scores * (forest.is_kind("title") | is_header_subheading)
    )


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return the index of each page's highest-scoring node, taking the first on a tie."""
    max_scores = np.maximum.reduceat(scores, forest.roots[:-1])
    max_indices = np.flatnonzero(scores == max_scores[segment_ids(forest.roots)])
    return max_indices[np.searchsorted(max_indices, forest.roots[:-1])]
