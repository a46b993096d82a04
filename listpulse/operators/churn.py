"""Membership churn between database exports: the joins and departures that a net member count hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.operators.skew import spread_join
from listpulse.operators.subscribers import is_member
from listpulse.sources.dumps import VALID, parse_lines
from listpulse.workspace import materialize


def membership_churn(lines: DataFrame) -> DataFrame:
    """Count the addresses per list that ``joined``, ``departed`` or ``stayed`` since ``previous_ts``.

    An export with an invalid member line would show false departures, so it is skipped and the next
    valid export is compared with the previous valid one.
    """
    member_records = parse_lines(
        lines.filter(F.col("source_table") == "member"), tables=("member",)
    )
    parsed = materialize(
        member_records.drop("json_text", "deliveries", "id", "bounce_score"),
        "parsed-members",
    )

    export_window = Window.partitionBy("source_table").orderBy("extract_ts")
    export_pairs = (
        parsed.groupBy("source_table", "extract_ts")
        .agg(F.bool_and(F.col("status") == VALID).alias("usable"))
        .filter("usable")
        .select(
            F.lag("extract_ts").over(export_window).alias("previous_ts"),
            F.col("extract_ts").alias("later_ts"),
        )
        .filter(F.isnotnull("previous_ts"))
        .withColumn("extract_ts", F.explode(F.array("previous_ts", "later_ts")))
    )
    members = parsed.filter(
        is_member() & F.isnotnull("list_id") & F.isnotnull("address_id")
    )

    comparison_key = ["later_ts", "list_id", "previous_ts"]
    in_later_export = F.col("extract_ts") == F.col("later_ts")
    before, after = F.col("before"), F.col("after")
    return (
        spread_join(members, materialize(export_pairs, "comparisons"), "extract_ts")
        .groupBy(*comparison_key, "address_id")
        .agg(
            F.bool_or(~in_later_export).alias("before"),
            F.bool_or(in_later_export).alias("after"),
        )
        .groupBy(comparison_key)
        .agg(
            F.count_if(after & ~before).alias("joined"),
            F.count_if(before & ~after).alias("departed"),
            F.count_if(before & after).alias("stayed"),
        )
        .withColumnRenamed("later_ts", "extract_ts")
    )
