"""Scalability tests for physical plans: pushdown, data skew and shuffle size."""

import re

import pytest
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.functions.times import timestamp_ntz_literal
from listpulse.operators import components
from listpulse.operators.hosts import rollup_by_domain
from listpulse.operators.overlap import audience_overlap
from listpulse.operators.similarity import cluster_similar_lists, similar_lists
from listpulse.operators.skew import salted_join, spread_join, tiled_join
from listpulse.plans import alerts, gauges, operations, subscribers
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.warehouses import AS_OF

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and about a tenth have a null key."""
    row_id = F.col("id")
    return spark.range(90_000, numPartitions=16).withColumn(
        "key", F.when(row_id % 3 == 0, 0).when(row_id % 7 > 0, row_id)
    )


def largest_partition_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(gauges.bouncing_members_total(spark, small_dir))
    assert "EqualTo(role,1), GreaterThan(bounce_score,0)" in plan
    assert "ReadSchema: struct<list_id:string,role:int,bounce_score:int>" in plan
    assert "EqualTo(metric,bouncing_members_total)" in plan_of(
        alerts.alert_bounce_spike(spark, small_dir)
    )


def test_top_lists_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*3, Partial",
        plan_of(operations.top_bouncing_lists(spark, small_dir)),
    )


def test_spread_join_lets_aqe_split_hot_key_unlike_plain_join(skewed, configure):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.shuffle.partitions": "64",
    }
    configure(
        {
            **NO_BROADCAST,
            **skew_conf,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(key_counts_df, "key", "left")) > 0.33
    assert (
        largest_partition_share(spread_join(skewed, key_counts_df, "key", "left"))
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_keys_and_matches_plain_join(
    skewed, configure, how
):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key_counts_df = skewed.groupBy("key").count()
    joined_df = salted_join(skewed, key_counts_df, "key", salt="id", how=how)
    assert largest_partition_share(joined_df) < 0.1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(key_counts_df, "key", how)
    )


@pytest.mark.parametrize("hub", [-1, 10**9])
def test_connected_components_distributes_high_degree_vertex_across_partitions(
    spark, configure, monkeypatch, hub
):
    configure({**NO_BROADCAST, "spark.sql.shuffle.partitions": "32"})
    partition_shares = []

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        partition_shares.append(largest_partition_share(joined_df))
        return joined_df

    monkeypatch.setattr(components, "salted_join", salted_join_spy)
    row_id = F.col("id")
    edges_df = (
        spark.range(30_000)
        .select(2 * row_id, F.when(row_id % 3 == 0, hub).otherwise(2 * row_id + 1))
        .toDF("a", "b")
    )
    components_df = components.connected_components(edges_df, "a", "b")
    assert components_df.where(F.col("root") == min(hub, 0)).count() == 10_000
    assert max(partition_shares) < 0.1


def test_int_and_bigint_join_keys_match(spark, skewed):
    int_key_df = skewed.withColumn("key", F.col("key").cast("int"))
    lookup_df = create_literal_df(spark, [(0,), (1,), (2**32 + 2,)], "key bigint")
    assert (
        spread_join(int_key_df, lookup_df, "key").count()
        == salted_join(int_key_df, lookup_df, "key", "id").count()
        == 30_001
    )


def test_tiled_join_distributes_single_key_and_emits_each_pair_once(spark, configure):
    configure(NO_BROADCAST)
    left_df, right_df = (
        spark.range(600).select(F.lit(1).alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    pairs_df = tiled_join(left_df, right_df, ["key"], F.lit(600), F.col("b"), tile=20)
    assert_rows_equal(
        pairs_df.agg(F.count("*"), F.count_distinct("a", "b")), [(360_000, 360_000)]
    )
    assert largest_partition_share(pairs_df) < 0.3


def test_domain_rollup_does_not_replicate_large_list_per_host(spark):
    """Each host has the shared large list and its own small list with one overlapping and one new subscriber."""
    num_hosts = 20_000
    large_list_size = 200_000
    row_id = F.col("id")
    small_list_id = F.concat(F.lit("own"), row_id % num_hosts)
    lists_df = spark.range(2 * num_hosts).select(
        F.when(row_id < num_hosts, "huge").otherwise(small_list_id).alias("list_id"),
        (row_id % num_hosts).alias("mail_host"),
    )
    memberships_df = spark.range(large_list_size + 2 * num_hosts).withColumns(
        {
            "list_id": F.when(row_id < large_list_size, "huge").otherwise(
                small_list_id
            ),
            "address_id": row_id % (large_list_size + num_hosts),
            "role": F.lit(1),
            "bounce_score": F.lit(0),
        }
    )
    addresses_df = spark.range(large_list_size + num_hosts).withColumns(
        {
            "email": F.concat(row_id, F.lit("@x.test")),
            "verified_on": timestamp_ntz_literal(AS_OF),
        }
    )
    assert_rows_equal(
        rollup_by_domain(lists_df, memberships_df, addresses_df)
        .groupBy("level", "subscribers")
        .count(),
        [
            ("domain", large_list_size + 1, num_hosts),
            ("all", large_list_size + num_hosts, 1),
        ],
    )


def test_result_is_unchanged_after_shuffle_output_loss(spark, small_dir):
    result_df = subscribers.list_audience_overlap(spark, small_dir)
    expected = collect_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and collect_sorted_rows(result_df) == expected


def make_lists_with_hot_subscribers(spark, num_lists, everywhere, own):
    """Build lists that each have ``everywhere`` shared subscribers and ``own`` unique ones.

    Shared subscribers are hot keys: a self-join on just one of them would produce billions of rows.
    """
    subscriber_ids = F.concat(
        F.sequence(F.lit(-everywhere), F.lit(-1)),
        F.array(*[F.col("id") * own + n for n in range(own)]),
    )
    df = spark.range(num_lists).select(
        F.col("id").cast("string").alias("list_id"),
        F.explode(subscriber_ids).alias("email"),
    )
    return df.withColumn("email", F.col("email").cast("string"))


def test_hot_subscribers_generate_no_overlap_candidates(spark):
    assert audience_overlap(
        make_lists_with_hot_subscribers(spark, 50_000, everywhere=9, own=2)
    ).isEmpty()


@pytest.mark.parametrize(
    ("everywhere", "own", "family_size"), [(1, 1, 1), (3, 0, 50_000), (12, 1, 50_000)]
)
def test_clustering_avoids_pair_explosion_for_duplicate_lists_and_hot_subscribers(
    spark, everywhere, own, family_size
):
    clusters_df = cluster_similar_lists(
        make_lists_with_hot_subscribers(spark, 50_000, everywhere, own)
    )
    assert_rows_equal(
        clusters_df.groupBy("family_size").count(), [(family_size, 50_000)]
    )


def shuffled_rows(plan):
    """Return the number of records written by each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in shuffled_rows(children.apply(i))
    ]
    return (
        [records_written.get().value(), *child_counts]
        if records_written.isDefined()
        else child_counts
    )


@pytest.mark.parametrize(
    ("find", "lists", "people", "subscribes", "pairs"),
    [
        (similar_lists, 60, 2000, "true", range(1770, 1771)),
        (similar_lists, 60, 2000, "person <> list", range(1770, 1771)),
        (
            audience_overlap,
            1000,
            200,
            "pmod(xxhash64(list, person), 10) = 0",
            range(1, 100),
        ),
    ],
)
def test_shuffle_size_is_bounded_by_input_plus_output(
    spark, configure, find, lists, people, subscribes, pairs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    combinations_df = spark.range(lists * people).selectExpr(
        f"id % {lists} AS list", f"id div {lists} AS person"
    )
    subscriptions_df = combinations_df.where(subscribes).selectExpr(
        "string(list) AS list_id", "string(person) AS email"
    )
    result_df = find(subscriptions_df)
    pair_count = len(result_df.collect())
    assert pair_count in pairs
    assert (
        max(shuffled_rows(result_df._jdf.queryExecution().executedPlan()))
        <= subscriptions_df.count() + pair_count
    )


def test_single_hot_subscriber_does_not_make_lists_similar(spark):
    assert similar_lists(
        make_lists_with_hot_subscribers(spark, 50_000, everywhere=1, own=1)
    ).isEmpty()
