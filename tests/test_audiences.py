"""Tests for the audience set algorithms against brute force on skewed and edge-case data."""

import random
from itertools import combinations

import pytest

from listpulse.frames import create_literal_df
from listpulse.operators.components import connected_components
from listpulse.operators.cover import greedy_cover
from listpulse.operators.overlap import audience_overlap
from listpulse.operators.similarity import cluster_similar_lists, similar_lists
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def audiences():
    """Build random lists, exact and near duplicates, a long chain of overlapping lists, and 12 hub subscribers on many lists."""
    rng = random.Random(7)
    lists = {
        f"random{i}": set(rng.sample(range(90), rng.randrange(1, 50)))
        for i in range(40)
    }
    lists |= {f"copy{i}": set(range(100, 115)) for i in range(12)}
    lists |= {
        f"near{i}": set(rng.sample(range(200, 230), rng.randrange(14, 30)))
        for i in range(30)
    }
    lists |= {
        f"chain{rng.random()}": set(range(start, start + 6))
        for start in range(300, 380, 2)
    }
    lists |= {
        f"tiny{i}": {-1, *range(500 + 3 * i, 500 + 3 * i + i % 3)} for i in range(30)
    }
    for list_id in lists:
        if list_id.startswith(("random", "near")):
            lists[list_id] |= set(rng.sample(range(-12, 0), rng.randrange(13)))
    return lists


@pytest.fixture(scope="module")
def subscribed(spark, audiences):
    rows = [
        (list_id, f"{subscriber}@x.test")
        for list_id, subscribers in audiences.items()
        for subscriber in subscribers
    ]
    return create_literal_df(spark, rows, "list_id string, email string")


def brute_force_overlaps(audiences):
    for (list_id_a, a), (list_id_b, b) in combinations(sorted(audiences.items()), 2):
        yield list_id_a, list_id_b, len(a & b), len(a), len(b), len(a & b) / len(a | b)


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize(
    ("min_shared", "hub_reach"), [(10, 1000), (10, 25), (10, 0), (3, 10), (1, 10)]
)
def test_overlap_is_exact_for_any_hub_threshold(
    audiences, subscribed, min_shared, hub_reach
):
    expected = [
        pair for pair in brute_force_overlaps(audiences) if pair[2] >= min_shared
    ]
    assert_rows_equal(audience_overlap(subscribed, min_shared, hub_reach), expected)


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.5, 64), (0.5, 2), (0.3, 64), (0.8, 64), (1.0, 64)]
)
def test_clusters_match_brute_force(audiences, subscribed, threshold, crowd):
    clusters = brute_force_components(
        audiences,
        [pair[:2] for pair in brute_force_overlaps(audiences) if pair[-1] >= threshold],
    )
    expected = [
        (list_id, min(cluster), len(cluster)) for list_id, cluster in clusters.items()
    ]
    assert_rows_equal(cluster_similar_lists(subscribed, threshold, crowd), expected)


def test_similar_lists_finds_high_similarity_pairs_without_false_positives(
    audiences, subscribed
):
    similarity = {pair[:2]: pair[-1] for pair in brute_force_overlaps(audiences)}
    actual = similar_lists(subscribed).collect()
    assert all(estimate == similarity[a, b] >= 0.5 for a, b, estimate in actual)
    assert len(actual) == len({row[:2] for row in actual})
    assert {pair for pair, jaccard in similarity.items() if jaccard >= 0.6} <= {
        row[:2] for row in actual
    }


def test_large_lists_have_accurate_similarity_estimates_and_exact_overlap(spark):
    large_lists = {
        f"list{start}": set(range(start, start + 3000)) for start in range(0, 2000, 150)
    }
    rows = [
        (list_id, f"{subscriber}@x.test")
        for list_id, subscribers in large_lists.items()
        for subscriber in subscribers
    ]
    subscribed_df = create_literal_df(spark, rows, "list_id string, email string")
    similarity = {pair[:2]: pair[-1] for pair in brute_force_overlaps(large_lists)}
    estimates = {
        (a, b): estimate for a, b, estimate in similar_lists(subscribed_df).collect()
    }
    assert all(
        abs(estimate - similarity[pair]) < 0.08 for pair, estimate in estimates.items()
    )
    assert {
        pair for pair, jaccard in similarity.items() if jaccard >= 0.6
    } <= estimates.keys()
    assert_rows_equal(
        audience_overlap(subscribed_df, 2000, hub_reach=5),
        [pair for pair in brute_force_overlaps(large_lists) if pair[2] >= 2000],
    )


@pytest.mark.parametrize("picks", [10, 1000])
def test_cover_matches_naive_greedy_algorithm(audiences, subscribed, picks):
    covered, expected = set(), []
    while len(expected) < picks and any(
        subscribers - covered for subscribers in audiences.values()
    ):
        best_list_id = min(
            audiences, key=lambda list_id: (-len(audiences[list_id] - covered), list_id)
        )
        expected.append(
            (
                len(expected) + 1,
                best_list_id,
                len(audiences[best_list_id] - covered),
                len(audiences[best_list_id] | covered),
            )
        )
        covered |= audiences[best_list_id]
    assert_rows_equal(greedy_cover(subscribed, picks), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(300, 600)),
    ]
    edges += [(999, leaf) for leaf in range(700, 900)] + [(2000, 2000)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]

    components = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        connected_components(
            create_literal_df(spark, [*edges, (5, None)], "a bigint, b bigint"),
            "a",
            "b",
        ),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )
