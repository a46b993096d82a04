"""Reports per mail host. A ``list_id`` belongs to every host it appears with in the lists table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df, union_all
from listpulse.functions.labels import label_text
from listpulse.operators.lists import count_memberships
from listpulse.operators.skew import salted_join, spread_join, estimate_num_partitions
from listpulse.operators.subscribers import is_member, mailable_addresses
from listpulse.workspace import materialize, materialize_with_metrics

# Grouping key of the rollup: identifies one host or the whole server.
_SCOPE_KEY = ["level", "domain"]


def get_list_hosts(lists_df: DataFrame) -> DataFrame:
    """Return the row count (``lists``) for each ``list_id`` and mail host (as label ``domain``)."""
    return lists_df.groupBy(
        "list_id", label_text(F.col("mail_host")).alias("domain")
    ).agg(F.count("*").alias("lists"))


def top_bouncing_lists(
    lists_df: DataFrame,
    memberships_df: DataFrame,
    top_n: int = 3,
    min_members: int = 20,
) -> DataFrame:
    """Return the ``top_n`` lists of each mail host, ranked by their share of bouncing members.

    Ties are broken by member count descending, then by ``list_id``. Each task keeps only its local
    top N per host before the shuffle, so a skewed host does not become a bottleneck.
    """
    bounce_shares_df = (
        count_memberships(memberships_df)
        .filter((F.col("members") >= min_members) & (F.col("bouncing") > 0))
        .withColumn("bounce_share", F.col("bouncing") / F.col("members"))
    )
    rank_window = Window.partitionBy("domain").orderBy(
        F.desc("bounce_share"), F.desc("members"), "list_id"
    )
    return (
        spread_join(get_list_hosts(lists_df), bounce_shares_df, "list_id")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("domain", "rank", "list_id", "members", "bouncing", "bounce_share")
    )


def rollup_by_domain(
    lists_df: DataFrame,
    memberships_df: DataFrame,
    addresses_df: DataFrame,
    max_host_fanout: int = 4,
) -> DataFrame:
    """Roll up list, member, bouncing member and distinct subscriber counts per host and for the server.

    ``level`` is ``domain`` for a host and ``all`` for the server-wide total row. A ``list_id``
    on several hosts is counted for each of them, but only once for the server.

    To limit join fan-out, each host's largest list that spans more than ``max_host_fanout`` hosts is its *base*.
    A base's subscribers are counted once and reused; the host's other lists add only those not on the base.
    """
    list_hosts_df = get_list_hosts(lists_df).withColumn("level", F.lit("domain"))
    list_stats_df = (
        list_hosts_df.groupBy("list_id")
        .agg(
            F.sum("lists").alias("lists"),
            (F.count("*") > max_host_fanout).alias("widespread"),
        )
        .join(count_memberships(memberships_df), "list_id", "left")
    )
    scoped_lists_df = union_all(
        [
            spread_join(list_hosts_df, list_stats_df.drop("lists"), "list_id", "left"),
            list_stats_df.withColumns({"level": F.lit("all"), "domain": F.lit("")}),
        ]
    )
    is_base_candidate = F.col("widespread") & (F.col("members") > 0)
    scoped_lists_df, metrics = materialize_with_metrics(
        scoped_lists_df, "hosted-lists", bases=F.count_if(is_base_candidate)
    )

    if metrics["bases"]:
        subscribers_df = _count_subscribers_with_base(
            scoped_lists_df,
            scoped_lists_df.filter(is_base_candidate),
            memberships_df,
            addresses_df,
        )
    else:
        subscribers_df = _distinct_subscribers(
            scoped_lists_df, _SCOPE_KEY, memberships_df, addresses_df
        )
    server_row_df = create_literal_df(
        lists_df.sparkSession, [("all", "")], "level string, domain string"
    )
    totals = [
        F.sum(F.zeroifnull(name)).alias(name)
        for name in ("lists", "members", "bouncing", "subscribers")
    ]
    return (
        union_all([scoped_lists_df, subscribers_df, server_row_df])
        .groupBy(_SCOPE_KEY)
        .agg(*totals)
    )


def _count_subscribers_with_base(
    scoped_lists_df: DataFrame,
    candidates_df: DataFrame,
    memberships_df: DataFrame,
    addresses_df: DataFrame,
) -> DataFrame:
    """Return partial ``subscribers`` counts that sum, per scope, to the distinct count over its base and other lists."""
    bases_df = candidates_df.groupBy(_SCOPE_KEY).agg(
        F.max(F.struct("members", "list_id"))["list_id"].alias("base")
    )
    base_lists_df = bases_df.select("base", F.col("base").alias("list_id")).distinct()
    base_subscribers_df = materialize(
        _distinct_subscribers(base_lists_df, ["base"], memberships_df, addresses_df),
        "base-subscribers",
    )
    base_counts_df = base_subscribers_df.groupBy("base").agg(
        F.count("*").alias("subscribers")
    )

    other_lists_df = spread_join(scoped_lists_df, bases_df, _SCOPE_KEY, "left").filter(
        ~F.col("list_id").eqNullSafe(F.col("base"))
    )
    other_subscribers_df = _distinct_subscribers(
        other_lists_df, [*_SCOPE_KEY, "base"], memberships_df, addresses_df
    )
    return union_all(
        [
            spread_join(bases_df, base_counts_df, "base"),
            other_subscribers_df.join(
                base_subscribers_df, ["base", "email"], "left_anti"
            ),
        ]
    )


def _distinct_subscribers(
    list_groups_df: DataFrame,
    group_keys: list[str],
    memberships_df: DataFrame,
    addresses_df: DataFrame,
) -> DataFrame:
    """Return one row per ``group_keys`` value and subscribed ``email``, with ``subscribers`` set to 1."""
    # Most memberships produce two rows in the join: one for the host and one for the server.
    num_partitions = estimate_num_partitions(memberships_df, 2 * memberships_df.count())
    members_df = salted_join(
        memberships_df.filter(is_member()),
        list_groups_df,
        "list_id",
        salt="id",
        join_tasks=num_partitions,
    )
    group_addresses_df = (
        members_df.select(*group_keys, "address_id")
        .repartition(num_partitions, *group_keys, "address_id")
        .distinct()
    )
    mailable_df = mailable_addresses(addresses_df).repartition(
        num_partitions, "address_id"
    )
    group_emails_df = group_addresses_df.repartition(num_partitions, "address_id").join(
        mailable_df, "address_id"
    )
    return (
        group_emails_df.repartition(num_partitions, *group_keys, "email")
        .groupBy(*group_keys, "email")
        .agg(F.lit(1).alias("subscribers"))
    )
