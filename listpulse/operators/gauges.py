"""List server gauges, each computed as a DataFrame of label columns and ``value``.

Every result starts with the database's key columns, so the same code handles a single database or
many exports of it at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.functions.labels import make_code_decoder, label_text, format_series
from listpulse.functions.times import epoch_seconds
from listpulse.operators.families import (
    CREATED,
    LAST_POST,
    PENDING_REQUESTS,
    MetricFamily,
    RowCount,
)
from listpulse.operators.skew import spread_join
from listpulse.sources.database import Database
from listpulse.sources.schemas import REQUEST_TYPES


def count_rows(database: Database, row_count: RowCount, as_of: Column) -> DataFrame:
    """Compute one row count. Labelled counts omit empty groups; unlabelled counts default to 0."""
    filtered_df = (
        database.table(row_count.table, row_count.columns)
        .withColumn("as_of", as_of)
        .filter(row_count.where)
    )
    label_columns = [
        column.alias(name) for name, column in _decode_labels(row_count).items()
    ]
    counts_df = filtered_df.groupBy(*database.keys, *label_columns).agg(
        F.count("*").alias("value")
    )
    if database.keys and not label_columns:
        return database.copies.join(counts_df, database.keys, "left").fillna(
            {"value": 0}
        )
    return counts_df


def count_families(
    database: Database, families: Sequence[MetricFamily], as_of: Column
) -> DataFrame:
    """Compute samples for multiple row count families, scanning each stored table once.

    Each table is grouped by the raw source columns of all its labels. Decoding and escaping then run
    once per group, and a final aggregation merges groups that map to the same series.
    """
    families_by_table: dict[str, list[MetricFamily]] = {}
    for family in families:
        families_by_table.setdefault(
            database.pools.get(family.count.table, family.count.table), []
        ).append(family)
    grouped_df = union_all(
        _count_table_families(database, table_families, as_of)
        for table_families in families_by_table.values()
    )
    counts_df = grouped_df.select(*database.keys, F.inline("samples")).filter(
        "value > 0"
    )

    if unlabelled_metrics := [
        family.name for family in families if not family.count.labels
    ]:
        zero_sample_columns = {
            "metric": F.explode(F.lit(unlabelled_metrics)),
            "series": F.lit(""),
            "value": F.lit(0),
        }
        counts_df = counts_df.unionByName(
            database.copies.withColumns(zero_sample_columns)
        )
    return counts_df.groupBy(*database.keys, "metric", "series").agg(
        F.sum("value").cast("double").alias("value")
    )


def count_pending_requests(database: Database) -> DataFrame:
    """Count pending moderation requests by ``list_id`` and ``type``, dropping those for unknown lists."""
    keys = database.keys
    columns_by_table = PENDING_REQUESTS.reads
    request_counts_df = (
        database.table("_request", columns_by_table["_request"])
        .groupBy(*keys, "mailing_list_id", "request_type")
        .count()
    )
    lists_df = database.table(
        "mailinglist", columns_by_table["mailinglist"]
    ).withColumnRenamed("id", "mailing_list_id")
    return (
        spread_join(lists_df, request_counts_df, [*keys, "mailing_list_id"])
        .groupBy(
            *keys,
            label_text(F.col("list_id")).alias("list_id"),
            make_code_decoder(REQUEST_TYPES)(F.col("request_type")).alias("type"),
        )
        .agg(F.sum("count").alias("value"))
    )


def get_list_timestamps(database: Database) -> DataFrame:
    """Return each list's last post and creation times in epoch seconds (0 if null), one column per family."""
    return database.table("mailinglist", LAST_POST.reads["mailinglist"]).select(
        *database.keys,
        label_text(F.col("list_id")).alias("list_id"),
        F.coalesce(epoch_seconds(F.col("last_post_at")), F.lit(0.0)).alias(
            LAST_POST.name
        ),
        F.coalesce(epoch_seconds(F.col("created_at")), F.lit(0.0)).alias(CREATED.name),
    )


def _count_table_families(
    database: Database, families: Sequence[MetricFamily], as_of: Column
) -> DataFrame:
    columns_by_table: dict[str, list[str]] = {}
    for family in families:
        columns_by_table.setdefault(family.count.table, []).extend(family.count.columns)
    group_columns = dict.fromkeys(
        label.column for family in families for label in family.count.labels
    )
    source_df = database.together(columns_by_table).withColumn("as_of", as_of)
    return source_df.groupBy(*database.keys, *group_columns).agg(
        _aggregate_family_samples(tuple(families))
    )


@cache
def _aggregate_family_samples(families: tuple[MetricFamily, ...]) -> Column:
    """Build an aggregate expression yielding one sample per family. Cached because every scrape reuses it."""
    samples = [
        F.struct(
            F.lit(family.name).alias("metric"),
            format_series(_decode_labels(family.count)).alias("series"),
            F.count_if(
                (F.col("source_table") == family.count.table)
                & F.expr(family.count.where)
            ).alias("value"),
        )
        for family in families
    ]
    return F.array(*samples).alias("samples")


def _decode_labels(row_count: RowCount) -> dict[str, Column]:
    return {label.name: label.decode(F.col(label.column)) for label in row_count.labels}
