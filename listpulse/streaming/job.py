"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listpulse.workspace import cleaning_up


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that arrive in ``path`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def with_trigger(
    writer: DataStreamWriter, interval: timedelta | None
) -> DataStreamWriter:
    """Set a processing-time trigger, or an available-now trigger if ``interval`` is None."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in ``output`` from a stream.

    The checkpoint is stored in ``<output>/progress``, and a job restarted on the same directory
    resumes from it. Spark then replays any uncommitted batch, so :meth:`apply` must be idempotent,
    no matter where a previous attempt was interrupted.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without ``interval``, it processes the available data and stops."""

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            with cleaning_up():
                self.apply(batch, batch_id)

        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.output}/progress"
        ).foreachBatch(apply_batch)
        return with_trigger(writer, interval).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return :meth:`result`."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. A replayed batch keeps its original id."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""
