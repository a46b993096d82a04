"""Cluster lists by size, staffing, bounces and moderation backlog."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.operators.lists import count_queued_requests, count_memberships
from listpulse.workspace import run_in_parallel, materialize


def list_profiles(
    lists: DataFrame, memberships: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``members``, ``bouncing``, ``staff`` and ``held`` message counts of each list with members."""
    held_counts = (
        lists.join(count_queued_requests(requests), "id")
        .groupBy("list_id")
        .agg(F.sum("held_messages").alias("held"))
    )
    return (
        count_memberships(memberships)
        .filter(F.col("members") > 0)
        .join(held_counts, "list_id", "left")
        .select(
            "list_id",
            "members",
            "bouncing",
            "staff",
            F.zeroifnull("held").alias("held"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 6
) -> DataFrame:
    """Add a k-means ``cluster`` to :func:`list_profiles`, so that thresholds can be set per cluster.

    Counts are log-transformed, bounces are expressed as a rate, and all features are standardised.
    Many lists have the same small counts, so the model is fitted on distinct points weighted by
    frequency. k-means can converge to a poor local optimum, so ``num_runs`` models are fitted in
    parallel and the one with the lowest cost is kept.
    """
    profiles = materialize(profiles, "list-profiles")
    features = _standardise_features(profiles)
    points = materialize(
        profiles.groupBy(features.alias("point")).count(), "profile-points"
    )

    centroids = [row.point for row in points.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        centroids = _fit_best_centroids(points, num_clusters, num_runs)
    return profiles.withColumn(
        "cluster", _nearest_centroid_index(features, sorted(centroids))
    )


def _standardise_features(profiles: DataFrame) -> Column:
    features = [
        F.log1p("members"),
        F.col("bouncing") / F.col("members"),
        F.log1p("staff"),
        F.log1p("held"),
    ]
    feature_stats = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    scaled = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, profiles.agg(*feature_stats).first()
        )
    ]
    return F.array(*scaled)


def _fit_best_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    weighted_points = points.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # With very few points, k-means|| can pick fewer than k centroids; random initialisation cannot.
        init_mode = "random" if seed == 0 else "k-means||"
        return KMeans(
            k=num_clusters,
            weightCol="count",
            initMode=init_mode,
            seed=seed,
            maxIter=100,
            tol=0.01,
        ).fit(weighted_points)

    models = run_in_parallel(points.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid_index(point: Column, centroids: list[list[float]]) -> Column:
    squared_distances = F.array(
        *[
            sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
