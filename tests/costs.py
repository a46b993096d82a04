"""Measure the cost of Spark jobs from the session's stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class JobMetrics:
    """Shuffle write totals over all stages, and the highest average shuffle rows read per task in any stage.

    ``held_rows_per_task`` is the same maximum for the output rows of stages that sort or aggregate in memory.
    """

    shuffled_rows: int
    shuffled_bytes: int
    rows_per_task: float
    held_rows_per_task: float


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run ``action`` and return the metrics of the Spark jobs that it started."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stages = {
        stage_id: stage
        for job_id in job_ids
        for stage_id, stage in _get_job_stages(sc, job_id).items()
    }.values()
    return JobMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
        max(
            (
                stage.outputRecords() / stage.numTasks()
                for stage in stages
                if stage.peakExecutionMemory()
            ),
            default=0,
        ),
    )


def _get_job_stages(sc: SparkContext, job_id: int) -> dict[int, JavaObject]:
    """Return a job's stages by id. In a long session the status store evicts skipped stages first, which cost nothing."""
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
        with suppress(Py4JJavaError):
            stages[stage_id] = status_store.lastStageAttempt(stage_id)
    num_completed = sum(
        stage.status().name() == "COMPLETE" for stage in stages.values()
    )
    assert (
        num_completed >= status_store.job(job_id).numCompletedStages()
    ), f"The metrics of a stage that job {job_id} ran are gone"
    return stages


def generate_samples(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic samples for one site: one scrape per second, with 50 series in each of 4 metric families."""
    return (
        spark.range(num_rows, numPartitions=2)
        .selectExpr(
            "'site' AS site",
            "TIMESTAMP_NTZ '2024-01-15' + (id div 200) * INTERVAL 1 SECOND AS snapshot_ts",
            "IF(id % 200 = 0, 'exporter_up', concat('metric', id % 4)) AS metric",
            """IF(id % 200 = 0, '', concat('step="', id % 200, '"')) AS series""",
            "1D AS value",
            "TIMESTAMP_NTZ '2024-01-16' AS received_at",
        )
        .localCheckpoint()
    )
