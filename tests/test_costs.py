"""Tests that shuffle volume stays low and rows per task stay bounded as the input grows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.functions.times import EPOCH, HOUR, floor_time
from listpulse.jobs.history import SampleHistory, export_pages
from listpulse.jobs.pages import PageHistory
from listpulse.operators import skew
from listpulse.operators.alerts import evaluate
from listpulse.operators.fleet import build_delivery_report
from listpulse.operators.history import compact_to_intervals
from listpulse.operators.hosts import rollup_by_domain
from listpulse.operators.lists import repeated_memberships
from listpulse.operators.overlap import audience_overlap
from listpulse.operators.similarity import cluster_similar_lists, similar_lists
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.costs import NO_BROADCAST, measure_job_metrics, generate_samples

NUM_SUBSCRIPTIONS = 60_000


@pytest.fixture
def subscribed(spark, configure):
    """Return synthetic subscriptions with long, incompressible keys; each email is on up to 12 of 2,000 lists."""
    configure(NO_BROADCAST)
    subscriptions_df = spark.range(NUM_SUBSCRIPTIONS).selectExpr(
        "sha2(string(pmod(xxhash64(id), 2000)), 256) AS list_id",
        "sha2(string(id div 12), 256) AS email",
    )
    return subscriptions_df.distinct().localCheckpoint()


def test_job_metrics_are_complete_after_old_stages_are_evicted(spark):
    single_stage_rdd = spark.range(1, numPartitions=1)._jdf.rdd()

    def run_stages(count):
        for _ in range(count):
            single_stage_rdd.count()

    def run_job():
        spark.range(100).repartition(2).collect()
        run_stages(200)

    # Spark retains only 1,000 stages (spark.ui.retainedStages).
    run_stages(1000)
    assert measure_job_metrics(spark, run_job).shuffled_rows == 100


def test_list_clustering_shuffles_subscription_strings_only_twice(spark, subscribed):
    def run_job():
        assert_rows_equal(
            cluster_similar_lists(subscribed).groupBy("family_size").count(),
            [(1, 2000)],
        )

    assert measure_job_metrics(spark, run_job).shuffled_bytes < 400 * NUM_SUBSCRIPTIONS


def test_export_pages_shuffles_samples_once(spark, output):
    assert (
        measure_job_metrics(
            spark, lambda: export_pages(generate_samples(spark, 20_000), output)
        ).shuffled_rows
        < 1.1 * 20_000
    )


def test_loading_gzipped_pages_does_not_shuffle_comments(spark, output):
    samples_df = generate_samples(spark, 20_000).selectExpr(
        "site",
        "snapshot_ts",
        "concat('m', md5(series)) AS metric",
        "series",
        "value",
        "received_at",
    )
    export_pages(samples_df, output, gzip=True)
    history = PageHistory(spark, output)
    assert (
        measure_job_metrics(
            spark, lambda: history.load(f"{output}/pages")
        ).shuffled_rows
        < 2.1 * 20_000
    )
    assert history.samples().count() == 20_000 and history.quarantine().isEmpty()


def test_page_marker_is_forward_filled_across_blocks_of_a_large_file(
    spark, tmp_path, output
):
    markers = [
        f'# PAGE site="{site}",snapshot_ts="2024-01-15 00:00:00"\n' for site in "ab"
    ]
    filler = "# comment\n" * 140_000
    (tmp_path / "page").write_text(
        f"{markers[0]}{filler}mlist_x 1\n{markers[1]}mlist_x 2\n{filler}mlist_y 3\n"
    )
    history = PageHistory(spark, output)
    history.load(str(tmp_path / "page"))
    assert_rows_equal(
        history.samples().select("site", "value"), [("a", 1.0), ("b", 2.0), ("b", 3.0)]
    )


def test_pairs_below_overlap_threshold_are_not_shuffled(spark, subscribed):
    assert (
        measure_job_metrics(
            spark, lambda: assert_rows_equal(audience_overlap(subscribed), [])
        ).shuffled_rows
        < 5 * NUM_SUBSCRIPTIONS
    )


@pytest.fixture
def small_tasks(configure, monkeypatch):
    """Set a target of 1,000 rows per task and configure too few shuffle partitions to meet it."""
    configure({**NO_BROADCAST, "spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000, raising=False)


def test_merge_scales_task_count_with_input_size(spark, small_tasks, output):
    history = SampleHistory(spark, output)
    assert (
        measure_job_metrics(
            spark, lambda: history.merge(generate_samples(spark, 10_000))
        ).rows_per_task
        <= 1000
    )
    assert history.read().count() == 10_000


@pytest.mark.parametrize("hours", [1, 4, 25])
def test_merge_into_existing_hourly_partitions_bounds_rows_per_task(
    spark, small_tasks, configure, output, hours
):
    # Make one task read many files, as it would in a large table.
    configure({"spark.sql.files.minPartitionNum": "1"})
    shifted_ts = F.expr(
        f"snapshot_ts + second(snapshot_ts) % {hours} * INTERVAL 1 HOUR"
    )
    samples_df = generate_samples(spark, 10_000).withColumn("snapshot_ts", shifted_ts)
    history = SampleHistory(spark, output)
    history.merge(samples_df.filter("metric = 'exporter_up'"))

    job_metrics = measure_job_metrics(spark, lambda: history.merge(samples_df))
    assert job_metrics.held_rows_per_task <= 1000 and job_metrics.rows_per_task <= 1000
    assert collect_sorted_rows(
        history.read().drop("first_received_at")
    ) == collect_sorted_rows(samples_df)


def test_signatures_are_not_shuffled_once_per_band(spark, subscribed):
    assert (
        measure_job_metrics(
            spark, lambda: assert_rows_equal(similar_lists(subscribed), [])
        ).shuffled_bytes
        < 300 * NUM_SUBSCRIPTIONS
    )


def test_delivery_report_scales_task_count_with_input_size(spark, small_tasks):
    report_df = build_delivery_report(
        generate_samples(spark, 10_000).union(generate_samples(spark, 200))
    ).select("samples", "repeated")
    assert (
        measure_job_metrics(
            spark, lambda: assert_rows_equal(report_df, [(10_000, 200)])
        ).rows_per_task
        <= 1000
    )


def test_rollup_scales_task_count_with_input_size(spark, small_tasks):
    lists_df = spark.range(100).selectExpr(
        "string(id) AS list_id", "string(id % 2) AS mail_host"
    )
    memberships_df = spark.range(10_000).selectExpr(
        "id",
        "string(id % 100) AS list_id",
        "1 AS role",
        "id AS address_id",
        "0 AS bounce_score",
    )
    addresses_df = spark.range(10_000).selectExpr(
        "id", "concat(id, '@x.test') AS email", "localtimestamp() verified_on"
    )

    def run_job():
        counts_df = rollup_by_domain(lists_df, memberships_df, addresses_df).select(
            "domain", "subscribers"
        )
        assert_rows_equal(counts_df, [("", 10_000), ("0", 5000), ("1", 5000)])

    assert measure_job_metrics(spark, run_job).rows_per_task <= 1500


def test_duplicate_detection_scales_task_count_with_input_size(spark, small_tasks):
    memberships_df = spark.range(10_005).selectExpr(
        "'a' AS list_id", "1 AS role", "id % 10000 AS address_id"
    )
    duplicates_df = repeated_memberships(memberships_df.localCheckpoint())
    assert (
        measure_job_metrics(
            spark, lambda: assert_rows_equal(duplicates_df, [("a", "member", 5, 5)])
        ).rows_per_task
        <= 1000
    )


def test_interval_compaction_scales_task_count_with_input_size(spark, small_tasks):
    intervals_df = compact_to_intervals(generate_samples(spark, 10_000))
    assert intervals_df.rdd.getNumPartitions() == 10
    assert_rows_equal(intervals_df.groupBy("points").count(), [(50, 200)])


def test_floor_time_avoids_decimal_arithmetic_before_and_after_epoch(spark, capsys):
    timestamps = [
        EPOCH + hours * HOUR + timedelta(microseconds=offset)
        for hours in (-1, 0, 1)
        for offset in (-1, 0, 1)
    ]
    timestamps += [
        datetime(1800, 5, 6, 7, 59, 59, 5),
        datetime(2024, 3, 10, 2, 30),
        datetime(9999, 1, 1, 1, 1),
    ]
    df = create_literal_df(
        spark, [(ts,) for ts in timestamps], "time timestamp_ntz"
    ).repartition(2)
    floored_df = df.select("time", floor_time(F.col("time"), HOUR))
    assert_rows_equal(
        floored_df,
        [(ts, ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps],
    )
    floored_df.explain()
    assert "decimal" not in capsys.readouterr().out
