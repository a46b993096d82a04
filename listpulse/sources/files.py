"""Read and write source tables as files: one directory per table, in Parquet, CSV or JSON Lines.

CSV files have a header and follow RFC 4180. As in database export tools, an unquoted empty field is
null and a quoted one is an empty string. JSON files have one object per line, with explicit nulls.
Both formats may be gzipped.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.strict_json import (
    has_value,
    get_json_field,
    cast_json_field,
    with_json_object,
)
from listpulse.sinks.text import GZIP_OPTIONS
from listpulse.sources.database import Database
from listpulse.sources.parquet import read_parquet
from listpulse.sources.schemas import SOURCE_TABLES
from listpulse.workspace import run_in_parallel

FORMATS = ("parquet", "csv", "json")

_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # The default here is the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    # Multiline CSV files are not splittable, so keep them small.
    "csv": {
        **_CSV_DIALECT,
        **_TIME_FORMAT,
        "lineSep": "\n",
        "maxRecordsPerFile": "2000000",
    },
    "json": {**_TIME_FORMAT, "ignoreNullFields": "false"},
}


def export_database(
    database: Database, output_dir: str, file_format: str, gzip: bool = False
) -> None:
    """Write each source table to ``<output_dir>/<table>``, failing if that directory already exists.

    ``gzip`` compresses CSV and JSON, which are otherwise many times the size of Parquet.
    """
    _validate_format(file_format)
    tables, options = database.tables(), _WRITE_OPTIONS[file_format]
    if gzip and file_format != "parquet":
        # Gzipped files are not splittable either, so keep them small.
        options = {**options, **GZIP_OPTIONS, "maxRecordsPerFile": "500000"}

    def write_table(name: str) -> None:
        tables[name].write.options(**options).save(f"{output_dir}/{name}", file_format)

    run_in_parallel(database.spark, write_table, tables)


def open_file_database(
    spark: SparkSession, input_dir: str, file_format: str, line_end: str = "\n"
) -> Database:
    """Open the database export in ``input_dir``. ``line_end`` is the CSV record separator.

    Extra columns are ignored. A missing table or column, or a value that doesn't match its declared
    type, raises an error instead of being read as null.
    """
    _validate_format(file_format)
    readers = {
        "parquet": _read_parquet,
        "csv": partial(_read_csv, line_end=line_end),
        "json": _read_json,
    }
    return Database(
        spark, lambda name: readers[file_format](spark, f"{input_dir}/{name}", name)
    )


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; expected one of {', '.join(FORMATS)}"
        )


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_parquet(spark, path)


def _read_csv(spark: SparkSession, path: str, name: str, line_end: str) -> DataFrame:
    # Spark reads every field equal to nullValue as null. A random sentinel matches no field,
    # so only unquoted empty fields become null.
    options = {
        **_CSV_DIALECT,
        "multiLine": "true",
        "lineSep": line_end,
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.options(**options).csv(path).columns
    if not header:
        raise ValueError(f"No CSV header in {path}")
    schema = ", ".join(
        f"`{column}` {SOURCE_TABLES[name].get(column, 'string')}" for column in header
    )
    return spark.read.options(**options).csv(
        path, schema, enforceSchema=False, mode="FAILFAST"
    )


def _read_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read JSON Lines, inferring the columns from the first line and validating every line against them."""
    column_types = SOURCE_TABLES[name]
    lines_df = spark.read.text(path).filter(F.trim("value") != "")
    if not lines_df.inputFiles():
        raise FileNotFoundError(f"No files in {path}")
    first_row = lines_df.select(F.json_object_keys("value").alias("names")).first()
    present_columns = (
        column_types
        if first_row is None or first_row.names is None
        else first_row.names
    )

    columns = []
    for column in filter(present_columns.__contains__, column_types):
        field = get_json_field("record", column)
        error_message = f"Source table {name!r} has a line without a valid {column_types[column]} in column {column}"
        null_or_error = F.when(
            field.isNull() | has_value(field), F.raise_error(F.lit(error_message))
        )
        columns.append(
            F.coalesce(
                cast_json_field(field, column_types[column]), null_or_error
            ).alias(column)
        )

    records_df = with_json_object(lines_df, "value", column_types, into="record")
    malformed_error = F.raise_error(
        F.lit(f"Source table {name!r} has a line that is not a JSON object")
    )
    validated_record = F.when(F.col("record").isNull(), malformed_error).otherwise(
        F.array("record")
    )
    # Spark cannot prune a generator, so the validation runs even when rows are only counted.
    return records_df.select(F.explode(validated_record).alias("record")).select(
        *columns
    )
