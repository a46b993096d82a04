"""Persistent Parquet tables that can be rewritten without duplicating or losing rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listpulse.frames import create_literal_df
from listpulse.operators.skew import get_shuffle_partitions
from listpulse.storage import StoragePath

PartitionValue = datetime | date | int | str

# Staging directory for rewritten rows until they are published. Spark ignores names that start with _.
_STAGING_DIR = "_staged/rows"
_PENDING_MARKER = f"{_STAGING_DIR}/_PENDING"
_PUBLISHED_MARKER = f"{_STAGING_DIR}/_PUBLISHED"
_EMPTIED, _VERSION = "_EMPTIED-", "_VERSION-"

# Up to this many partitions, writing one file per task per partition is cheaper than a shuffle.
_FEW_PARTITIONS = 4

# With at least this many partitions, file creation justifies full parallelism regardless of row count.
_MANY_PARTITIONS = 24

_SMALL_FILE_BYTES = 1 << 20


class ParquetTable:
    """A plain Parquet directory with a declared schema, optionally partitioned by one column.

    Compatible with any Parquet reader. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names
        self._folder = StoragePath(spark, path)

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partition_by: str | None = None
    ) -> ParquetTable:
        """Return a table with the schema of ``rows``."""
        return cls(
            rows.sparkSession, path, rows.schema.toNullable().toDDL(), partition_by
        )

    def without_write_sort(self) -> ParquetTable:
        """Return this table bound to a cloned session with concurrent output file writers enabled.

        By default each task sorts all its rows by partition before writing, and one split of highly compressed
        files can hold far more rows than fit in memory. A task that writes more than a few partitions still sorts.
        The session is cloned because changing the setting during another thread's write could fail that write.
        """
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        # Spark falls back to sorting as soon as this many files are open.
        session.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _FEW_PARTITIONS + 1
        )
        return type(self)(session, self.path, self.schema, self.partition_by)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing the others.

        A table or partition that does not exist is treated as empty.
        """
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            paths = [
                f"{self.path}/{dir_name}" for dir_name in self._stored_names(partitions)
            ]
        if not paths:
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(self.columns)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_literal_df(self.spark, [], self.schema)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._folder.check_replaceable(self.partition_by)
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite every partition present in ``rows`` and truncate the remaining ``partitions``.

        Spark moves a partition into place only once it is complete, so none is ever partially written.
        """
        has_few = 0 < len(partitions) <= _FEW_PARTITIONS
        has_many = len(partitions) >= _MANY_PARTITIONS
        if has_many:
            rows = rows.repartitionByRange(
                get_shuffle_partitions(rows),
                self.partition_by,
                F.xxhash64(*self.columns),
            )
        written_partitions = self._write(
            rows,
            "overwrite",
            rebalance=not (has_few or has_many),
            partitionOverwriteMode="dynamic",
        )
        self._empty_out(self._stored_names(set(partitions) - written_partitions))

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``incoming_df`` with ``merge_fn(existing_df, incoming_df)``."""
        self.recover()
        affected_partitions = [
            value
            for (value,) in incoming_df.select(self.partition_by).distinct().collect()
        ]
        if affected_partitions:
            self.rewrite_partitions(
                merge_fn(self.read(affected_partitions), incoming_df),
                affected_partitions,
            )

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionValue],
        version: int | None = None,
    ) -> None:
        """Like :meth:`replace_partitions`, for rows derived from the partitions being overwritten.

        A crash between deleting an old partition and moving the new one into place would lose
        data, so the new rows are staged first. Call :meth:`recover` before reading the partitions
        to be rewritten. A rewrite with a ``version`` is atomic, and :meth:`is_at` reports whether
        it was committed.
        """
        if version is None and not self._stored_names(partitions):
            self.replace_partitions(rows, partitions)
            return
        observation = Observation()
        observed_df = rows.select(self.columns).observe(
            observation, F.collect_set(self.partition_by).alias("partitions")
        )
        observed_df.write.parquet(f"{self.path}/{_STAGING_DIR}", mode="overwrite")
        staged_partitions = set(observation.get["partitions"])
        for dir_name in self._stored_names(set(partitions) - staged_partitions):
            self._folder.touch(f"{_STAGING_DIR}/{_EMPTIED}{dir_name}")
        self._folder.touch(f"{_STAGING_DIR}/{_VERSION}{version}")
        self._folder.touch(_PENDING_MARKER)
        self._publish_staged(staged_partitions)

    def recover(self) -> None:
        """Complete a rewrite that was interrupted while publishing its staged rows."""
        if self._folder.exists(_PENDING_MARKER):
            self._publish_staged(())

    def is_at(self, version: int) -> bool:
        """Run recovery, then return whether the latest rewrite was committed with this version."""
        self.recover()
        return self._folder.exists(_PUBLISHED_MARKER) and self._folder.exists(
            f"{_STAGING_DIR}/{_VERSION}{version}"
        )

    def _publish_staged(self, partitions: Collection[PartitionValue]) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{_STAGING_DIR}"
        )
        self.replace_partitions(staged_df, partitions)
        self._empty_out(self._folder.suffixes(_EMPTIED, _STAGING_DIR))
        self._folder.rename(_PENDING_MARKER, _PUBLISHED_MARKER)

    def _empty_out(self, dir_names: list[str]) -> None:
        for dir_name in dir_names:
            self.empty().drop(self.partition_by).write.parquet(
                f"{self.path}/{dir_name}", mode="overwrite"
            )

    def _write(
        self, rows: DataFrame, mode: str, rebalance: bool = True, **options: str
    ) -> set[PartitionValue]:
        """Write ``rows`` and return the partition values written.

        Rebalancing produces one file for a small partition and splits a large one across many tasks.
        """
        rows = rows.select(self.columns)
        if self.partition_by is None:
            rows.write.parquet(self.path, mode=mode)
            return set()
        if rebalance:
            rows = rows.hint("rebalance", self.partition_by)
        observation = Observation()
        observed_df = rows.observe(
            observation, F.collect_set(self.partition_by).alias("partitions")
        )
        observed_df.write.options(**options).parquet(
            self.path, mode=mode, partitionBy=self.partition_by
        )
        return set(observation.get["partitions"])

    def _stored_names(self, partitions: Collection[PartitionValue]) -> list[str]:
        return list(
            filter(self._folder.exists, map(self._folder_name, sorted(partitions)))
        )

    def _folder_name(self, partition: PartitionValue) -> str:
        """Return the partition's directory name in Spark's format."""
        value_str = str(partition)
        if isinstance(partition, datetime) and partition.microsecond:
            value_str = value_str.rstrip("0")
        return f"{self.partition_by}={value_str.replace(':', '%3A')}"


class AppendOnlyTable(ParquetTable):
    """An append-only partitioned table whose readers tolerate duplicate rows.

    This makes appending a batch safe to replay, and far cheaper than rewriting existing data.
    """

    max_files = 64

    def add(self, rows: DataFrame) -> set[PartitionValue]:
        """Append rows and return the partition values written.

        Each call creates new files, so a partition with more than ``max_files`` small files is compacted.
        """
        self.recover()
        written_partitions = self._write(rows, "append")
        fragmented = [
            value for value in written_partitions if self._is_fragmented(value)
        ]
        if fragmented:
            self.rewrite_partitions(
                self.read(fragmented).hint("rebalance", self.partition_by), fragmented
            )
        return written_partitions

    def _is_fragmented(self, partition: PartitionValue) -> bool:
        file_count, total_bytes = self._folder.usage(self._folder_name(partition))
        return (
            file_count > self.max_files and total_bytes < file_count * _SMALL_FILE_BYTES
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    table = ParquetTable.like(rows, path)
    table.overwrite(rows)
    return table.read()
