"""Materialization of intermediate results in shared storage, and concurrent submission of Spark jobs.

DataFrames that a job reuses are written to the ``spark.checkpoint.dir`` directory. This truncates
the lineage, survives executor loss, and gives Spark accurate size statistics when it plans the next
join. Jobs that publish their result delete their intermediates. Files that back a lazily returned
DataFrame have to stay, so apply an age-based retention policy to the directory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from listpulse.storage import ManagedDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

_intermediate_dirs: ContextVar[list[ManagedDirectory]] = ContextVar("intermediates")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors can access.

    If none is configured, only a local-mode session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return _new_scratch_dir(spark, purpose).path


def materialize(
    df: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and return a DataFrame that reads it back."""
    scratch_dir = _new_scratch_dir(df.sparkSession, purpose)
    _intermediate_dirs.get([]).append(scratch_dir)
    df.write.parquet(
        scratch_dir.path, partitionBy=partition_by, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


def materialize_with_metrics(
    df: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    compression: str | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate named aggregates in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, purpose, partition_by, compression), observation.get


@contextmanager
def cleaning_up(keep_last: bool = False) -> Iterator[None]:
    """Delete the results materialized in this block or function on exit, except the last if ``keep_last``."""
    created_dirs: list[ManagedDirectory] = []
    token = _intermediate_dirs.set(created_dirs)
    try:
        yield
    finally:
        _intermediate_dirs.reset(token)
        if keep_last and created_dirs:
            _intermediate_dirs.get([]).append(created_dirs.pop())
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs don't leave executors idle.

    The actions inherit the caller's job group and tags, and can be cancelled with them.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _new_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    return ManagedDirectory(spark, f"{get_shared_dir(spark)}/listpulse", purpose)
