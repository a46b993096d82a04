"""A compact representation of list subscribers, for algorithms that scan them repeatedly.

A subscription stored as two strings is many times larger than an integer in an array. Each email is therefore
encoded as an integer id, ``person``, and each list as a single row, a *pack*. Only very large lists are split
across several packs. Join packs before exploding them, so that the compact form is what gets shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listpulse.operators.skew import hot_key_hashes, estimate_num_partitions
from listpulse.workspace import cleaning_up, materialize, materialize_with_metrics


@cleaning_up(keep_last=True)
def pack_audiences(
    subscribed: DataFrame, person: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize distinct (``list_id``, ``email``) pairs as packs; also return a partition count for exploding them.

    A pack has a ``list_id``, its subscriber ids in ``people``, and each subscriber's number of lists in ``reaches``.
    ``whole`` is false if the list is split across packs. Each email is assigned a unique id, unless
    ``person`` provides an expression that derives the id from it.
    """
    email_window = Window.partitionBy("email")
    if person is None:
        person = F.min("row").over(email_window)
    entries = (
        subscribed.filter(F.isnotnull("email"))
        .withColumn("reach", F.count("*").over(email_window).cast("int"))
        .withColumn("row", F.monotonically_increasing_id())
        .select("list_id", person.alias("person"), "reach")
    )
    entries, metrics = materialize_with_metrics(
        entries,
        "subscriptions",
        compression="zstd",
        size=F.count("*"),
        huge=hot_key_hashes(entries, "list_id", 1000),
    )
    num_partitions = estimate_num_partitions(entries, metrics["size"])
    salt = F.when(
        F.xxhash64("list_id").isin(metrics["huge"]),
        F.pmod(F.xxhash64("person"), F.lit(num_partitions)),
    )
    packs = (
        entries.withColumn("share", salt)
        .repartition(num_partitions, "list_id", "share")
        .groupBy(F.xxhash64("list_id"), "list_id", "share")
        .agg(F.sort_array(F.collect_list(F.struct("reach", "person"))).alias("entries"))
        .select("list_id", "entries.person", "entries.reach", F.isnull("share"))
        .toDF("list_id", "people", "reaches", "whole")
    )
    return materialize(packs, "audiences", compression="zstd"), num_partitions


def explode_packs(packs: DataFrame) -> DataFrame:
    """Return one row per ``person`` in each pack, with their ``reach`` and the pack's other columns."""
    entries = F.inline(F.arrays_zip("people", "reaches")).alias("person", "reach")
    return packs.select("*", entries).drop("people", "reaches")
