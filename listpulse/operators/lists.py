"""List-level reports.

Each fact table is aggregated to one row per list before it is joined, so a list that holds a large
share of the memberships does not skew the joins.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.functions.emails import fold
from listpulse.functions.labels import make_code_decoder
from listpulse.functions.times import EPOCH, timestamp_ntz_literal
from listpulse.operators.bounces import is_unprocessed
from listpulse.operators.filters import FilterSet
from listpulse.operators.skew import salted_join, spread_join, estimate_num_partitions
from listpulse.operators.subscribers import is_member
from listpulse.sources.schemas import HELD_MESSAGE, MODERATOR, OWNER, ROLES


def is_staff() -> Column:
    """Return whether a membership has the owner or moderator role."""
    return F.col("role").isin(OWNER, MODERATOR)


def count_memberships(memberships: DataFrame) -> DataFrame:
    """Count ``members``, ``staff`` and ``bouncing`` members for each non-null ``list_id``."""
    return (
        memberships.filter(F.isnotnull("list_id"))
        .groupBy("list_id")
        .agg(
            F.count_if(is_member()).alias("members"),
            F.count_if(is_staff()).alias("staff"),
            F.count_if(is_member() & (F.col("bounce_score") > 0)).alias("bouncing"),
        )
    )


def count_queued_requests(requests: DataFrame) -> DataFrame:
    """Count ``held_messages`` and ``other_requests`` per list, keyed by the list's ``id``."""
    is_held = F.col("request_type").eqNullSafe(HELD_MESSAGE)
    return requests.groupBy(F.col("mailing_list_id").alias("id")).agg(
        F.count_if(is_held).alias("held_messages"),
        F.count_if(~is_held).alias("other_requests"),
    )


def build_health_report(
    lists: DataFrame,
    memberships: DataFrame,
    requests: DataFrame,
    bounces: DataFrame,
    bans: DataFrame,
) -> DataFrame:
    """Return one row per list with its size, staff, bounces, moderation queue, bans and last post time."""
    count_columns = ["members", "staff", "bouncing", "unprocessed_bounces", "bans"]
    facts = [
        count_memberships(memberships),
        bounces.filter(is_unprocessed()).select(
            "list_id", F.lit(1).alias("unprocessed_bounces")
        ),
        bans.select("list_id", F.lit(1).alias("bans")),
    ]
    list_counts = (
        union_all(facts)
        .groupBy("list_id")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return (
        spread_join(
            lists.join(count_queued_requests(requests), "id", "left"),
            list_counts,
            "list_id",
            "left",
        )
        .fillna(0, [*count_columns, "held_messages", "other_requests"])
        .fillna(False, "emergency")
        .select(
            "id",
            "list_id",
            "emergency",
            "last_post_at",
            "members",
            "staff",
            "bouncing",
            F.try_divide("bouncing", "members").alias("bounce_share"),
            "held_messages",
            "other_requests",
            "unprocessed_bounces",
            "bans",
        )
    )


def unmoderated_queues(
    lists: DataFrame, requests: DataFrame, memberships: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Find lists with held messages but no owner or moderator who is verified and not bouncing."""
    verified_addresses = addresses.filter(F.isnotnull("verified_on")).select(
        F.col("id").alias("address_id"), "verified_on"
    )
    is_reachable = F.isnotnull("verified_on") & (F.zeroifnull("bounce_score") <= 0)
    staff_counts = (
        salted_join(
            memberships.filter(is_staff()),
            verified_addresses,
            "address_id",
            salt="id",
            how="left",
        )
        .groupBy("list_id")
        .agg(F.count("*").alias("staff"), F.count_if(is_reachable).alias("reachable"))
    )
    backlogged_lists = lists.join(
        count_queued_requests(requests).filter(F.col("held_messages") > 0), "id"
    )
    return (
        spread_join(backlogged_lists, staff_counts, "list_id", "left")
        .fillna(0, ["staff", "reachable"])
        .filter(F.col("reachable") == 0)
        .select("id", "list_id", "held_messages", "staff")
    )


def dormant_lists(
    lists: DataFrame,
    memberships: DataFrame,
    as_of: datetime,
    min_idle_time: timedelta = timedelta(days=365),
) -> DataFrame:
    """Find lists whose last activity is unknown or at least ``min_idle_time`` ago, with their member counts.

    A ``last_post_at`` equal to the epoch is treated as null, since the gauges cannot distinguish the
    two. For a list with no posts, the last activity falls back to ``created_at``.
    """
    never_posted = F.isnull("last_post_at") | (
        F.col("last_post_at") == timestamp_ntz_literal(EPOCH)
    )
    idle_time = timestamp_ntz_literal(as_of) - F.when(
        never_posted, F.col("created_at")
    ).otherwise(F.col("last_post_at"))
    dormant = lists.filter(
        idle_time.isNull() | (idle_time >= F.lit(min_idle_time))
    ).select(
        "id",
        "list_id",
        never_posted.alias("never_posted"),
        F.extract(F.lit("DAY"), idle_time).cast("long").alias("idle_days"),
    )
    return spread_join(
        dormant, count_memberships(memberships), "list_id", "left"
    ).select(*dormant.columns, F.zeroifnull("members").alias("members"))


def repeated_memberships(memberships: DataFrame) -> DataFrame:
    """Count duplicate memberships (same list, role and address), which inflate the member gauge.

    Per ``list_id`` and ``role`` label, ``addresses`` counts the addresses with duplicates and ``surplus``
    counts the extra rows. Duplicates are rare, so the rows are repartitioned before grouping; otherwise
    partial aggregation would hold a whole file split in each task.
    """
    return (
        memberships.filter(F.isnotnull("list_id") & F.isnotnull("address_id"))
        .repartition(
            estimate_num_partitions(memberships), "list_id", "role", "address_id"
        )
        .groupBy("list_id", "role", "address_id")
        .count()
        .filter(F.col("count") > 1)
        .groupBy("list_id", make_code_decoder(ROLES)(F.col("role")).alias("role"))
        .agg(
            F.count("*").alias("addresses"), F.sum(F.col("count") - 1).alias("surplus")
        )
    )


def audit_exclusions(
    filters: FilterSet, lists: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Validate every list id that a filter excludes, since an unmatched id is silently ignored.

    The ``finding`` is ``effective`` if the id has ``members`` and ``empty_list`` if it matches a list
    with none. Otherwise it is ``misspelled`` if a list id differs from it only in case or surrounding
    spaces, with the smallest such id as the ``suggestion``, or else ``unknown_list``.
    """
    known_ids = lists.select("list_id", F.lit(True).alias("known")).distinct()
    normalized_ids = lists.groupBy(fold(F.col("list_id")).alias("folded")).agg(
        F.min("list_id").alias("closest")
    )
    finding = (
        F.when(F.col("members") > 0, "effective")
        .when(F.col("known"), "empty_list")
        .when(F.isnotnull("closest"), "misspelled")
        .otherwise("unknown_list")
    )
    return (
        filters.excluded_lists(lists.sparkSession)
        .join(count_memberships(memberships), "list_id", "left")
        .join(known_ids, "list_id", "left")
        .withColumn("folded", fold(F.col("list_id")))
        .join(normalized_ids, "folded", "left")
        .select(
            *filters.name_columns,
            "list_id",
            finding.alias("finding"),
            F.zeroifnull("members").alias("members"),
            F.when(finding == "misspelled", F.col("closest")).alias("suggestion"),
        )
    )
