"""Read Parquet tables whose files may have different columns (schema drift)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from listpulse.frames import union_all

log = logging.getLogger(__name__)

# Two distinct sentinel values per type, chosen so that min/max statistics prune most row groups.
_SENTINEL_VALUES = {
    "boolean": ("false", "true"),
    "tinyint": ("-127", "127"),
    "smallint": ("-32767", "32767"),
    **dict.fromkeys(
        ("int", "bigint", "float", "double"), ("-2147483647", "-2000000000")
    ),
    "string": ("'\U0010ffff0'", "'\U0010ffff1'"),
    **dict.fromkeys(
        ("date", "timestamp", "timestamp_ntz"), ("'9999-01-01'", "'9999-01-02'")
    ),
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read only the columns present in every file, so that referencing any other column fails.

    Spark infers the schema from one file and silently fills a column missing from another file with null,
    or with the column's default if it has one. A file therefore lacks a column if and only if its first row
    equals the default for each of two different defaults. The check runs on the executors and usually
    reads only the file footers.
    """
    df = spark.read.parquet(path)
    fields = [
        field
        for field in df.schema
        if field.dataType.simpleString() in _SENTINEL_VALUES
    ]
    if len(df.inputFiles()) < 2 or not fields:
        return df
    first_matches_df, second_matches_df = (
        union_all(
            _find_files_with_sentinel(spark, path, field, sentinel_index)
            for field in fields
        )
        for sentinel_index in (0, 1)
    )
    missing_columns = dict(
        first_matches_df.intersect(second_matches_df)
        .groupBy("column")
        .agg(F.min("file"))
        .collect()
    )
    for column, file in missing_columns.items():
        log.warning("Column %s is missing from %s", column, file)
    common_schema = StructType(
        [field for field in df.schema if field.name not in missing_columns]
    )
    return spark.read.schema(common_schema).parquet(path) if missing_columns else df


def _find_files_with_sentinel(
    spark: SparkSession, path: str, field: StructField, sentinel_index: int
) -> DataFrame:
    data_type = field.dataType.simpleString()
    default_sql = f"CAST({_SENTINEL_VALUES[data_type][sentinel_index]} AS {data_type})"
    schema = StructType(
        [
            StructField(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": default_sql}
            )
        ]
    )
    df = spark.read.schema(schema).parquet(path)
    matches_df = df.filter(
        (df[f"`{field.name}`"] == F.expr(default_sql))
        & (F.col("_metadata.row_index") == 0)
    )
    return matches_df.select(
        F.lit(field.name).alias("column"), F.col("_metadata.file_path").alias("file")
    )
