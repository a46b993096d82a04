"""Thin wrappers around the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, child: str = ".") -> bool:
        """Return whether this path, or ``child`` under it, exists."""
        return self._files.exists(self._child(child))

    def usage(self, child: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a subdirectory."""
        summary = self._files.getContentSummary(self._child(child))
        return summary.getFileCount(), summary.getLength()

    def suffixes(self, prefix: str, child: str = ".") -> list[str]:
        """List the names that start with ``prefix`` in this directory or in ``child``, with the prefix removed."""
        if not self.exists(child):
            return []
        entries = self._files.listStatus(
            self._child(child), self._hadoop.GlobFilter(f"{prefix}*")
        )
        return [entry.getPath().getName().removeprefix(prefix) for entry in entries]

    def touch(self, child: str) -> None:
        """Create an empty file under this path."""
        self._files.createNewFile(self._child(child))

    def rename(self, child: str, new_name: str) -> None:
        """Rename a file under this path."""
        if not self._files.rename(self._child(child), self._child(new_name)):
            raise OSError(f"Could not rename {child} to {new_name} in {self._path}")

    def check_replaceable(self, partition_by: str | None = None) -> None:
        """Raise ``FileExistsError`` if the path contains anything but previous Spark output with the same layout.

        Spark's overwrite mode deletes its target, so this guards against data loss from a mistyped output path.
        """
        if not self.exists():
            return
        allowed_prefixes = (
            f"{partition_by}=" if partition_by else "part-",
            ".part-",
            "_",
            "._",
            ".spark-staging-",
        )
        for entry in self._files.listStatus(self._path):
            name = entry.getPath().getName()
            if not name.startswith(allowed_prefixes):
                raise FileExistsError(
                    f"Refusing to replace {self._path}: {name} is not part of an earlier output"
                )

    def _child(self, child: str):
        return self._new_path(self._path, child)


class ManagedDirectory(StoragePath):
    """A uniquely named directory under ``parent``. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)
