"""Strict parsing of JSON objects.

By default, ``from_json`` is lenient: it ignores trailing text, parses ``1`` and ``"1"`` to the same
string, and returns null for a missing field. Validation must distinguish these cases, so the JSON
is tagged before parsing. Every string is prefixed with an apostrophe and every null becomes the
string ``null'``. A field parsed as a string then preserves its original JSON type:

=========== ===============
JSON        field
=========== ===============
missing     null
``null``    ``null'``
``"1"``     ``'1``
``1``       ``1``
``true``    ``true``
=========== ===============
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING_OR_NULL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"?|(null)(?!\s*:)'
_TAG_REPLACEMENT = '"$2\'$1"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def with_json_object(
    df: DataFrame, json_col: str, field_names: Iterable[str], into: str
) -> DataFrame:
    """Parse ``json_col`` into the struct column ``into``, whose fields are read with :func:`get_json_field`.

    The new column is null unless the input is exactly one valid JSON object. For duplicate keys the
    last value is used, and keys not in ``field_names`` are ignored.

    The input is wrapped in an array that ends with a sentinel object. The sentinel's key (``seal``) is
    untagged, so the input cannot spoof it, and it is the second element only if the input is one
    complete value with no trailing content.
    """
    tagged_json = F.regexp_replace(json_col, _STRING_OR_NULL_PATTERN, _TAG_REPLACEMENT)
    wrapped_json = F.concat(
        F.lit('{"items": ['), tagged_json, F.lit(', {"seal": true}]}')
    )
    fields_ddl = "".join(f"`'{name}`: string, " for name in field_names)
    schema = f"items array<struct<{fields_ddl}seal: boolean>>, damaged string"

    items = F.col(into)["items"]
    is_valid = F.col(into)["damaged"].isNull() & F.get(items, 1)["seal"]
    parsed_df = df.withColumn(
        into, F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(into, F.when(is_valid, F.get(items, 0)))


def get_json_field(struct_col: str, name: str) -> Column:
    """Return a field of a struct column created by :func:`with_json_object`, or null if it is missing."""
    return F.col(f"{struct_col}.`'{name}`")


def has_value(field: Column) -> Column:
    """Return whether a field is not a JSON null. The result is null if the field is missing."""
    return field != "null'"


def cast_json_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it has the wrong JSON type or is out of range.

    Types are never coerced: ``"1"`` and ``1.0`` are not valid integers. Timestamps must be ISO 8601
    strings without a time zone.
    """
    if data_type in ("bigint", "int"):
        return field.try_cast(data_type)
    if data_type == "boolean":
        return F.when(field.isin("true", "false"), field == "true")
    string_value = F.when(field.startswith("'"), F.substr(field, F.lit(2)))
    if data_type == "timestamp_ntz":
        return F.when(
            string_value.rlike(_ISO_TIMESTAMP_PATTERN), string_value.try_cast(data_type)
        )
    return string_value
