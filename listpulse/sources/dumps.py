"""Raw database exports: one JSON line per row, validated against its source table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.functions.strict_json import (
    has_value,
    get_json_field,
    cast_json_field,
    with_json_object,
)
from listpulse.sources.schemas import SOURCE_TABLES

VALID = "valid"

# Schema of a parsed line from any source table, excluding the raw JSON text.
PARSED_LINES_SCHEMA = (
    "extract_ts timestamp_ntz, source_table string, status string, "
    + ", ".join(
        dict.fromkeys(
            " ".join(column)
            for column_types in SOURCE_TABLES.values()
            for column in column_types.items()
        )
    )
)


def parse_lines(
    lines_df: DataFrame, tables: tuple[str, ...] = tuple(SOURCE_TABLES)
) -> DataFrame:
    """Deduplicate, parse and validate dump lines.

    Returns the input columns, ``deliveries`` (the number of times the line was received), the scraped
    columns of all ``tables``, and ``status``, which is the first of these that applies:

    * ``unknown_table``: the line's source table is not in ``tables``;
    * ``malformed``: the line is not exactly one standard JSON object;
    * ``missing_column``: a scraped column of its table is missing (a JSON null counts as present);
    * ``wrong_type``: a scraped column has a value of the wrong type or out of range;
    * ``valid``.

    Deduplication runs first, so each distinct line is parsed only once.
    """
    column_types = {
        column: data_type
        for name in tables
        for column, data_type in SOURCE_TABLES[name].items()
    }
    # array_min gives missing_column precedence, because it sorts before wrong_type.
    validation_error = F.array_min(
        F.array(*[_column_validation_error(column, tables) for column in column_types])
    )
    status = (
        F.when(~F.col("source_table").isin(*tables), "unknown_table")
        .when(F.isnull("record"), "malformed")
        .otherwise(F.coalesce(validation_error, F.lit(VALID)))
    )

    deduplicated_df = lines_df.groupBy("extract_ts", "source_table", "json_text").agg(
        F.count("*").alias("deliveries")
    )
    return (
        with_json_object(deduplicated_df, "json_text", column_types, into="record")
        .withColumns(
            {
                column: cast_json_field(
                    get_json_field("record", column), column_types[column]
                )
                for column in column_types
            }
        )
        # explode makes codegen put the status in its own method. Inlined, the code is too large for the JIT.
        .withColumn("status", F.explode(F.array(status)))
        .drop("record")
    )


def _column_validation_error(column: str, tables: tuple[str, ...]) -> Column:
    """Return a parsed column's validation error, or null if it is valid or not part of the line's table."""
    is_required = F.col("source_table").isin(
        [name for name in tables if column in SOURCE_TABLES[name]]
    )
    field = get_json_field("record", column)
    null_reason = F.when(field.isNull(), "missing_column").when(
        has_value(field), "wrong_type"
    )
    return F.when(is_required & F.isnull(column), null_reason)
