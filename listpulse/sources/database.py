"""A read-only, storage-independent view of a list server's tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StructField, TimestampType

from listpulse.sources.schemas import SOURCE_TABLES
from listpulse.workspace import run_in_parallel

# For each declared type, a regex matching the stored types that cast to it losslessly, barring overflow.
_LOSSLESS_CAST_PATTERNS = {
    **dict.fromkeys(("int", "bigint"), r"(tiny|small|big)?int|decimal\(\d+,0\)"),
    "string": r"string.*|(var)?char.*",
    "boolean": "boolean",
    "timestamp_ntz": "timestamp(_ntz)?|date",
}


class SourceError(Exception):
    """A source table or one of its required columns cannot be read."""


class Database:
    """The source tables, opened lazily and validated against their declared schemas.

    Lazy loading lets a scrape compute the gauges that don't depend on a broken table. Opened tables
    and failures are both cached, so create a new instance to pick up changes to the source.

    Args:
        spark: the session used for reading.
        open_table: returns the raw DataFrame of a source table, given its name.
        copies: one row per database copy, for tables that contain several copies. Its columns,
            the ``keys``, are present in every table and identify the copy.
        pools: maps source tables that are stored together to the combined table name passed to
            ``open_table``. The ``source_table`` column identifies each row's original table.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        copies: DataFrame | None = None,
        pools: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.copies = (
            spark.range(1, numPartitions=1).select() if copies is None else copies
        )
        self.keys: list[str] = self.copies.columns
        self.pools = pools or {}
        self._open_table = open_table
        self._opened: dict[str, DataFrame | Exception] = {}

    def open(self, names: Iterable[str]) -> None:
        """Open several tables in parallel. Errors are deferred until the failed table is accessed."""
        physical_names = {self.pools.get(name, name) for name in names}
        run_in_parallel(
            self.spark, self._open, physical_names, threads=len(SOURCE_TABLES)
        )

    def require(self, name: str, columns: Collection[str]) -> DataFrame:
        """Return the raw table, or raise :class:`SourceError` if it is unreadable or a column is missing or mistyped."""
        table = self._open(self.pools.get(name, name))
        if isinstance(table, Exception):
            raise SourceError(
                f"Source table {name!r} cannot be opened: {table}"
            ) from table
        required_columns = [*columns, "source_table"] if name in self.pools else columns
        missing_columns = [
            column for column in required_columns if column not in table.columns
        ]
        if missing_columns:
            raise SourceError(
                f"Source table {name!r} lacks column {', '.join(missing_columns)}"
            )
        for column in columns:
            stored_type = table.schema[column].dataType.simpleString()
            declared_type = SOURCE_TABLES[name][column]
            if stored_type != "void" and not re.fullmatch(
                _LOSSLESS_CAST_PATTERNS[declared_type], stored_type
            ):
                raise SourceError(
                    f"Source table {name!r} holds column {column} as {stored_type} instead of {declared_type}"
                )
        return table

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Return a table's key columns and the given columns (default: all), cast to their declared types."""
        return self.together(
            {name: list(SOURCE_TABLES[name] if columns is None else columns)}
        ).drop("source_table")

    def together(self, columns_by_table: Mapping[str, Collection[str]]) -> DataFrame:
        """Like :meth:`table`, for one table or several in the same combined table. Includes ``source_table``."""
        column_types = {
            column: SOURCE_TABLES[name][column]
            for name, columns in columns_by_table.items()
            for column in columns
        }
        for name, columns in columns_by_table.items():
            table = self.require(name, columns)
        cast_exprs = [
            _cast_column_sql(table.schema[column], data_type)
            for column, data_type in column_types.items()
        ]
        if name not in self.pools:
            return table.selectExpr(
                *self.keys, *cast_exprs, f"'{name}' AS source_table"
            )
        return table.filter(table["source_table"].isin(*columns_by_table)).selectExpr(
            *self.keys, *cast_exprs, "source_table"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return every source table, or raise a single :class:`SourceError` listing all failures."""
        self.open(SOURCE_TABLES)
        tables, errors = {}, []
        for name in SOURCE_TABLES:
            try:
                tables[name] = self.table(name)
            except SourceError as error:
                errors.append(error)
        if errors:
            raise SourceError("\n".join(map(str, errors))) from errors[0]
        return tables

    def _open(self, name: str) -> DataFrame | Exception:
        if name not in self._opened:
            try:
                self._opened[name] = self._open_table(name)
            except Exception as error:
                self._opened[name] = error
        return self._opened[name]


def _cast_column_sql(field: StructField, data_type: str) -> str:
    column = f"`{field.name}`"
    if field.dataType == TimestampType() and data_type == "timestamp_ntz":
        # A plain cast would use the session time zone instead of UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL 1 MICROSECOND AS {column}"
    if isinstance(field.dataType, DecimalType) or (
        field.dataType == LongType() and data_type == "int"
    ):
        overflow_check = f"IF({column} IS NULL, NULL, raise_error('Column {field.name} holds a value beyond {data_type}'))"
        return (
            f"coalesce(try_cast({column} AS {data_type}), {overflow_check}) AS {column}"
        )
    return f"CAST({column} AS {data_type}) AS {column}"
