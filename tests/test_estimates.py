"""Tests that sketches and models match exact results within their stated error bounds."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df, union_all
from listpulse.jobs.subscribers import publish_bounce_risk
from listpulse.operators.bounces import find_frequent_recipients
from listpulse.operators.profiles import cluster_profiles
from listpulse.plans import history, subscribers
from listpulse.plans.operations_sql import DOMAIN_ROLLUP
from listpulse.plans.subscribers_sql import FILTERED_MEMBERS_BY_SETTING
from listpulse.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.warehouses import write_warehouse

PROFILE_SCHEMA = (
    "list_id string, members bigint, bouncing bigint, staff bigint, held bigint"
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_duckdb(warehouse_dir, sql):
    return connect_duckdb(warehouse_dir).sql(sql).fetchall()


def assert_close_counts(estimates, expected):
    estimates, expected = (
        {tuple(row[:-1]): row[-1] for row in rows}
        for rows in (estimates.collect(), expected)
    )
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - count) <= (max(0.05 * count, 2) if count else 0)
        for key, count in expected.items()
    )


def test_filter_estimates_are_zero_without_subscribers(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path, {"filter_setting": [("s", json.dumps({"f": []}))]}
    )
    assert_rows_equal(
        subscribers.approx_filtered_members(spark, warehouse_dir), [("s", "f", 0)]
    )


def assert_frequent_values(result_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        email: estimate
        for email, estimate, reported_total in result_df.collect()
        if reported_total == total
    }
    assert {
        email for email, count in exact_counts.items() if count * 200 >= total
    } <= estimates.keys()
    assert all(exact_counts[email] >= 0.004 * total for email in estimates)
    assert all(
        abs(estimate - exact_counts[email]) <= 0.001 * total
        for email, estimate in estimates.items()
    )


def test_finds_heavy_hitters_at_threshold_when_cardinality_far_exceeds_counters(spark):
    row_id = F.col("id")
    skewed_key = (
        F.when(row_id % 200 < 20, row_id % 200)
        .when(row_id % 260 == 139, -1)
        .otherwise(row_id + 1000)
    )
    bounces_df = spark.range(400_000, numPartitions=16).select(
        skewed_key.cast("string").alias("email")
    )
    assert_frequent_values(
        find_frequent_recipients(bounces_df),
        bounces_df.toPandas()["email"].value_counts().to_dict(),
    )


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[list(labels)].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


PROVIDER_BASELINE_SQL = """
WITH examples AS (
    SELECT m.id, bounce_score > 0 AS bouncing, (registered_on >= '2022-01-01') IS TRUE AS held_out,
           CASE WHEN contains(email, '@') THEN string_split(email, '@')[-1] END AS provider
    FROM membership m JOIN address a ON a.id = address_id WHERE role = 1 AND bounce_score IS NOT NULL),
training AS (SELECT provider, CAST(bouncing AS INT) AS outcome FROM examples WHERE NOT held_out)
SELECT id, bouncing, coalesce(rate, (SELECT avg(outcome) FROM training))
FROM examples LEFT JOIN (SELECT provider, avg(outcome) AS rate FROM training GROUP BY 1) USING (provider)
WHERE held_out ORDER BY id
"""


def test_bounce_risk_beats_provider_baseline_on_holdout_set(spark, medium_dir, output):
    tables = Warehouse(spark, medium_dir).members_and_addresses()
    report = publish_bounce_risk(*tables, subscribers.HOLD_OUT_FROM, output)
    ids, labels, risk_scores = zip(*collect_sorted_rows(report.scores))
    expected_ids, expected_labels, baseline_scores = zip(
        *query_duckdb(medium_dir, PROVIDER_BASELINE_SQL)
    )

    assert (ids, labels) == (expected_ids, expected_labels) and 0 <= min(
        risk_scores
    ) <= max(risk_scores) <= 1
    assert report.area_under_roc == pytest.approx(area_under_roc(labels, risk_scores))
    assert report.area_under_roc > area_under_roc(labels, baseline_scores)


def test_bounce_risk_is_robust_to_one_address_on_half_of_the_rows(
    spark, medium_dir, output
):
    memberships_df, addresses_df = Warehouse(spark, medium_dir).members_and_addresses()
    baseline_auc = publish_bounce_risk(
        memberships_df, addresses_df, subscribers.HOLD_OUT_FROM, output
    ).area_under_roc

    # Synthetic hot key: an unverified address that never bounces, at a provider not seen elsewhere.
    hot_address_df = create_literal_df(
        spark, [(-1, "archive@made-up.test")], "id bigint, email string"
    )
    hot_memberships_df = memberships_df.withColumns(
        {"id": -F.col("id"), "address_id": F.lit(-1), "bounce_score": F.lit(0)}
    )
    tables = union_all([memberships_df, hot_memberships_df]), union_all(
        [addresses_df, hot_address_df]
    )
    assert (
        publish_bounce_risk(*tables, subscribers.HOLD_OUT_FROM, output).area_under_roc
        > baseline_auc - 0.002
    )


def get_scaled_points_and_clusters(result_df):
    members, bouncing, staff, held, cluster_ids = np.array(
        [row[1:] for row in result_df.collect()]
    ).T
    features = np.column_stack(
        [np.log1p(members), bouncing / members, np.log1p(staff), np.log1p(held)]
    )
    return (features - features.mean(0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(0), np.inf
    ), cluster_ids


def squared_distances_to_centroids(points, cluster_ids):
    centroids = np.array(
        [
            points[cluster_ids == cluster_id].mean(0)
            for cluster_id in np.unique(cluster_ids)
        ]
    )
    return ((points[:, None] - centroids) ** 2).sum(2)


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        distances = ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2).sum(
            2
        )
        for _ in range(30):
            distances = squared_distances_to_centroids(points, distances.argmin(1))
        costs.append(distances.min(1).sum())
    return min(costs)


@pytest.mark.parametrize("kinds", [0, 1, 3, 5, 6])
def test_cluster_count_equals_distinct_profile_count_up_to_k(spark, kinds):
    sizes = [1, 10**9, 10**9 + 1, 10**9 + 2, 10**9 + 3, 10**9 + 9][:kinds]
    rows = [(f"{size}-{i}", size, 0, 1, 0) for size in sizes for i in range(3)]
    assignments = {
        (row.members, row.cluster)
        for row in cluster_profiles(
            create_literal_df(spark, rows, PROFILE_SCHEMA)
        ).collect()
    }
    assert len(assignments) == kinds and {cluster for _, cluster in assignments} == set(
        range(min(kinds, 5))
    )
