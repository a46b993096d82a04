"""Sinks that write ordered text as a directory of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpulse.storage import StoragePath

_CURRENT_MARKER_PREFIX = "_CURRENT-"

# Write options for gzipped text. Repetitive text compresses nearly as well at the fastest level.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_text(ordered_lines: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write a sorted single-column DataFrame as UTF-8 text, overwriting any previous output.

    Each task writes one range of the sort order, so concatenating the files by name gives the full text.
    """
    StoragePath(ordered_lines.sparkSession, folder).check_replaceable()
    ordered_lines.write.mode("overwrite").options(
        **(GZIP_OPTIONS if gzip else {})
    ).text(folder, lineSep="\n")


class AtomicTextSink:
    """A text output that is replaced atomically, so readers always see a complete version.

    Writes rotate through the directories ``page-0``, ``page-1`` and ``page-2`` under ``base_path``. An empty
    marker file such as ``_CURRENT-page-1`` identifies the one to read. A new version is written to the next
    directory and committed by renaming the marker, so a crash before then leaves the old version current.
    A version stays readable until two newer ones have been committed. Concurrent writers are not supported.
    """

    _FOLDERS = ("page-0", "page-1", "page-2")

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._place = base_path
        self._files = StoragePath(spark, base_path)

    def publish(self, ordered_lines: DataFrame) -> None:
        """Write a sorted single-column DataFrame and commit it as the current version."""
        current_dir = self._current()
        next_dir = self._FOLDERS[
            (
                (self._FOLDERS.index(current_dir) + 1) % len(self._FOLDERS)
                if current_dir
                else 0
            )
        ]
        write_text(ordered_lines, f"{self._place}/{next_dir}")
        if current_dir:
            self._files.rename(
                _CURRENT_MARKER_PREFIX + current_dir, _CURRENT_MARKER_PREFIX + next_dir
            )
        else:
            self._files.touch(_CURRENT_MARKER_PREFIX + next_dir)

    def folder(self) -> str:
        """Return the directory of the current version, whose files form the text in name order."""
        if not (current_dir := self._current()):
            raise FileNotFoundError(f"Nothing has been published to {self._place}")
        return f"{self._place}/{current_dir}"

    def read(self) -> DataFrame:
        """Read the current version as a DataFrame with a single ``line`` column."""
        return self._spark.read.text(self.folder(), lineSep="\n").toDF("line")

    def _current(self) -> str | None:
        return next(iter(self._files.suffixes(_CURRENT_MARKER_PREFIX)), None)
