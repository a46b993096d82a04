"""Tests that streaming results match batch results after every micro-batch, across restarts and replays."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from listpulse.frames import create_literal_df
from listpulse.functions.times import DAY, EPOCH, HOUR, MINUTE
from listpulse.operators.alerts import evaluate
from listpulse.plans.dumps_sql import SNAPSHOT_BACKFILL
from listpulse.sinks.tables import ParquetTable
from listpulse.sources.filter_setting import InvalidSetting
from listpulse.sources.schemas import BOUNCE_EVENTS_SCHEMA, RECEIVED_SAMPLES_SCHEMA
from listpulse.streaming.bounces import BounceBursts, BounceWindows
from listpulse.streaming.job import read_parquet_stream
from listpulse.streaming.snapshots import SnapshotStream
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.warehouses import AS_OF


class StreamHarness:
    """Feed rows to a streaming job as Parquet files.

    Each run creates a new job on the same directory to simulate a restart.
    """

    def __init__(self, spark, base_dir, schema, job_cls, **options):
        self.spark = spark
        self.schema = schema
        self.inbox = f"{base_dir}/inbox"
        self.new_job = lambda: job_cls(spark, f"{base_dir}/job", **options)
        self.delivered = []

    def deliver(self, rows, crash=False):
        """Append rows to the input directory, run the job and return its result.

        With ``crash``, an initial run fails before committing its checkpoint, so the batch is replayed.
        """
        create_literal_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.inbox, mode="append"
        )
        self.delivered += rows
        stream_df = read_parquet_stream(self.spark, self.inbox, self.schema)
        if crash:
            failing_job = self.new_job()
            original_apply = failing_job.apply

            def apply_and_fail(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                raise InterruptedError

            failing_job.apply = apply_and_fail
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                failing_job.catch_up(stream_df)
        return self.new_job().catch_up(stream_df)


def shuffle_into_three_batches(rows):
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def expected_latest_samples(spark, rows):
    latest_ts_by_site = {site: ts for site, ts, *_ in sorted(rows)}
    rows_by_arrival = sorted(rows, key=lambda row: (row[5], row[4]))
    latest_values = {
        (site, metric, series, ts): value
        for site, ts, metric, series, value, _ in rows_by_arrival
    }
    return [
        (*key, value)
        for key, value in latest_values.items()
        if latest_ts_by_site[key[0]] == key[3]
    ]


def expected_scrape_gaps(spark, rows):
    return [
        (site, ts, next_ts, (next_ts - ts).total_seconds())
        for (site, ts), (next_site, next_ts) in pairwise(
            sorted({row[:2] for row in rows})
        )
        if site == next_site and next_ts - ts > timedelta(seconds=90)
    ]


def evaluate_batch_alerts(spark, rows):
    return collect_sorted_rows(
        evaluate(create_literal_df(spark, rows, RECEIVED_SAMPLES_SCHEMA))
    )


def bounce_windows(spark, rows):
    slide_interval = 15 * MINUTE
    bounce_counts = Counter()
    unprocessed_counts = Counter()
    for _, list_id, processed, _, ts in rows:
        for offset in range(4 if ts else 0):
            key = ts - (ts - EPOCH) % slide_interval - offset * slide_interval, (
                "None" if list_id is None else list_id
            )
            bounce_counts[key] += 1
            unprocessed_counts[key] += not processed
    return [
        (*key, count, unprocessed_counts[key]) for key, count in bounce_counts.items()
    ]


def bounce_bursts(spark, rows):
    distinct_bounces = {
        (list_id, email, ts)
        for _, list_id, _, email, ts in rows
        if ts and "@" in (email or "")
    }
    events = [
        (email.rpartition("@")[2].encode().lower().decode(), ts, list_id)
        for list_id, email, ts in distinct_bounces
    ]
    bursts = []
    for domain, domain_events in groupby(
        sorted(events, key=lambda event: event[:2]), lambda event: event[0]
    ):
        sessions = []
        for _, ts, list_id in domain_events:
            if not sessions or ts - sessions[-1][-1][0] > 5 * MINUTE:
                sessions.append([])
            sessions[-1].append((ts, list_id))
        for session in sessions:
            if domain and len(session) >= 10:
                bursts.append(
                    (
                        domain,
                        session[0][0],
                        session[-1][0],
                        len(session),
                        len({name for _, name in session} - {None}),
                    )
                )
    return bursts


def test_snapshot_stream_rejects_invalid_setting_on_init(spark, output):
    with pytest.raises(InvalidSetting):
        SnapshotStream(spark, output, "{")


def test_late_bounce_merges_two_multi_day_bursts(spark, output):
    # The recipient addresses are synthetic.
    long_burst = [
        (i, f"list{i % 7}", True, "a@x.test", AS_OF + 5 * i * MINUTE)
        for i in range(2600)
    ]
    short_burst = [
        (i, None, True, "a@y.test", AS_OF + 4 * DAY + 5 * (i - 9) * MINUTE)
        for i in range(10)
    ]
    unaffected_burst = [
        (i, None, True, "a@z.test", AS_OF + 3 * DAY + (i - 20) * MINUTE)
        for i in range(40)
    ]
    late_events = [long_burst.pop(1300), short_burst.pop()]

    harness = StreamHarness(spark, output, BOUNCE_EVENTS_SCHEMA, BounceBursts)
    assert sorted(
        row.bounces
        for row in harness.deliver(
            long_burst + short_burst + unaffected_burst
        ).collect()
    ) == [40, 1299, 1300]
    result_df = harness.deliver(late_events)
    assert sorted(row.bounces for row in result_df.collect()) == [10, 40, 2600]
    assert_rows_equal(result_df, bounce_bursts(spark, harness.delivered))


def corrupt_files(output, *patterns):
    """Corrupt the matching data files so that a job fails if it reads them."""
    for pattern in patterns:
        files = list(Path(output).glob(f"job/{pattern}/part-*"))
        assert files
        for file in files:
            file.write_text("made-up damage")


def test_new_bounce_does_not_read_old_partitions_of_open_burst(spark, output):
    long_burst = [
        (i, f"list{i % 7}", True, "a@x.test", AS_OF + 5 * i * MINUTE)
        for i in range(20 * 288)
    ]
    harness = StreamHarness(spark, output, BOUNCE_EVENTS_SCHEMA, BounceBursts)
    harness.deliver([*long_burst, (0, None, True, "a@tiny.test", AS_OF)])
    corrupt_files(output, "events/day=2024-01-*", "runs/day=2024-01-*")
    for email in ("a@tiny.test", "a@x.test"):
        result_df = harness.deliver(
            [(0, "new", True, email, AS_OF + 20 * DAY), long_burst[-1]]
        )
    assert_rows_equal(result_df, [("x.test", AS_OF, AS_OF + 20 * DAY, 20 * 288 + 1, 8)])


def test_crash_while_burst_moves_to_next_day_partition_creates_no_duplicates(
    spark, output, monkeypatch
):
    bounces = [
        (i, None, True, "a@x.test", AS_OF + (i - 10) * MINUTE) for i in range(12)
    ]
    harness = StreamHarness(spark, output, BOUNCE_EVENTS_SCHEMA, BounceBursts)
    harness.deliver(bounces[:10])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "_publish_staged", None)
        harness.deliver(bounces[10:11])
    assert_rows_equal(harness.deliver(bounces[11:]), bounce_bursts(spark, bounces))


def test_late_bounce_does_not_rewrite_unaffected_hour_partitions(spark, output):
    harness = StreamHarness(spark, output, BOUNCE_EVENTS_SCHEMA, BounceWindows)
    harness.deliver(
        [(hour, "x", True, None, AS_OF + hour * HOUR) for hour in (3, 12, 15)]
    )
    unaffected_files = set(Path(output).glob("job/windows/hour=* 1*/part-*"))
    assert_rows_equal(
        harness.deliver([(0, "x", False, None, AS_OF + 3 * HOUR)]),
        bounce_windows(spark, harness.delivered),
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)
