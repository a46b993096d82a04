"""Subscriber counts and reports.

A *subscriber* is an email, matched exactly, that belongs to a verified address, passes the plausibility
check and has a membership with the member role. Filters apply to memberships, not subscribers: an email
that is also on a non-excluded list is still counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.functions import emails
from listpulse.operators.families import FILTERED_MEMBERS
from listpulse.operators.filters import FilterSet
from listpulse.operators.skew import salted_join, spread_join, estimate_num_partitions
from listpulse.sources.database import Database
from listpulse.sources.schemas import MEMBER
from listpulse.workspace import materialize_with_metrics


def is_member() -> Column:
    """Return whether a membership row has the member role."""
    return F.col("role") == MEMBER


def is_mailable() -> Column:
    """Return whether an address row is verified and has a plausible email."""
    return F.col("verified_on").isNotNull() & emails.is_plausible(F.col("email"))


def mailable_addresses(addresses: DataFrame, *columns: str) -> DataFrame:
    """Return ``address_id``, ``email`` and the given columns for verified addresses with a plausible email."""
    return addresses.filter(is_mailable()).select(
        F.col("id").alias("address_id"), "email", *columns
    )


def subscribed_memberships(
    memberships: DataFrame, addresses: DataFrame, *address_columns: str
) -> DataFrame:
    """Return the nullable ``list_id`` and the ``email`` of every subscriber membership."""
    mailable = mailable_addresses(addresses, *address_columns)
    joined = salted_join(
        memberships.filter(is_member()), mailable, "address_id", salt="id"
    )
    return joined.select("list_id", "email", *address_columns)


def subscriptions(memberships: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``list_id`` and subscriber ``email``.

    The result is partitioned by email, so grouping by email needs no further shuffle.
    """
    list_emails = subscribed_memberships(memberships, addresses).filter(
        F.isnotnull("list_id")
    )
    return list_emails.repartition(
        estimate_num_partitions(memberships), "email"
    ).distinct()


def count_filtered_members(database: Database, filters: FilterSet) -> DataFrame:
    """Return the exact subscriber count for each filter, including filters with a count of 0.

    Regardless of the number of filters, memberships are pre-aggregated to one bitmask per address
    before the shuffle, and the join with the addresses reuses that shuffle.
    """
    keys = database.keys
    columns_by_table = FILTERED_MEMBERS.reads
    members = database.table("member", columns_by_table["member"]).filter(is_member())
    addresses = mailable_addresses(
        database.table("address", columns_by_table["address"]), *keys
    )
    by_address = (
        filters.mark(members).groupBy(*keys, "address_id").agg(*filters.combine())
    )

    # Ids are unique in a live table, but duplicates in raw exports are unbounded and can skew the join.
    join_fn = spread_join if keys else DataFrame.join
    by_email = (
        join_fn(addresses, by_address, [*keys, "address_id"])
        .groupBy(*keys, "email")
        .agg(*filters.combine())
    )
    by_mask = by_email.groupBy(*keys, *filters.words()).count()
    return (
        filters.per_filter(union_all([by_mask, database.copies]))
        .groupBy(*keys, *filters.name_columns)
        .agg(
            F.sum(F.when(filters.passes(), F.col("count")).otherwise(0)).alias("value")
        )
    )


def build_subscriber_funnel(
    memberships: DataFrame, addresses: DataFrame, filters: FilterSet
) -> DataFrame:
    """Count ``memberships`` and ``emails`` by ``outcome`` for each filter.

    A membership is assigned the first matching outcome: ``other_role``, ``no_address``,
    ``unverified``, ``bad_email``, ``excluded`` or ``counted``. Only the last two depend on the
    filter, so rows are aggregated to their distinct bitmasks before being expanded per filter.
    """
    mask_columns = filters.words()
    by_address = (
        filters.mark(memberships)
        .groupBy("address_id", is_member().alias("member"), *mask_columns)
        .count()
    )
    lookup = addresses.select(
        F.col("id").alias("address_id"),
        "email",
        F.isnotnull("verified_on").alias("verified"),
    )
    drop_reason = (
        F.when(~F.col("member").eqNullSafe(True), "other_role")
        .when(F.isnull("verified"), "no_address")
        .when(~F.col("verified"), "unverified")
        .when(~emails.is_plausible(F.col("email")).eqNullSafe(True), "bad_email")
    )
    classified = by_address.join(lookup, "address_id", "left").withColumn(
        "dropped", drop_reason
    )

    # Grouping sets aggregate by bitmask (for membership counts) and by email in a single pass. Each group
    # records the filters that any of its rows pass (bit_or) and that all of its rows pass (bit_and).
    is_mask_group = F.grouping("email") == 1
    totals = [
        F.sum("memberships").alias("memberships"),
        F.sum("emails").alias("emails"),
    ]
    by_masks = (
        classified.groupingSets(
            [["dropped", *mask_columns], ["dropped", "email"]],
            "dropped",
            "email",
            *mask_columns,
        )
        .agg(
            *filters.combine(F.bit_or, "some"),
            *filters.combine(F.bit_and, "every"),
            F.when(is_mask_group, F.sum("count")).otherwise(0).alias("memberships"),
        )
        .withColumn("emails", F.isnotnull("email").cast("long"))
        .groupBy("dropped", *filters.words("some"), *filters.words("every"))
        .agg(*totals)
    )
    # An email on both an excluded and a non-excluded list gets both outcomes.
    outcomes = F.array(
        F.when(filters.passes("some"), "counted"),
        F.when(~filters.passes("every"), "excluded"),
    )
    return (
        filters.per_filter(by_masks)
        .withColumn(
            "outcome",
            F.explode(
                F.when(F.isnull("dropped"), outcomes).otherwise(F.array("dropped"))
            ),
        )
        .filter(F.isnotnull("outcome"))
        .groupBy(*filters.name_columns, "outcome")
        .agg(*totals)
    )


def roster(
    memberships: DataFrame, addresses: DataFrame, filters: FilterSet
) -> DataFrame:
    """Return one row per filter and subscriber email that passes it.

    ``memberships``, ``lists`` and ``first_verified_on`` aggregate only the memberships that pass the filter.
    """
    first_verified = F.min("first_verified_on").alias("first_verified_on")
    aggregates = [
        F.sum("memberships").alias("memberships"),
        F.sum("lists").alias("lists"),
        first_verified,
    ]
    by_list = (
        subscribed_memberships(memberships, addresses, "verified_on")
        .groupBy("email", "list_id")
        .agg(
            F.count("*").alias("memberships"),
            F.min("verified_on").alias("first_verified_on"),
        )
        .withColumn("lists", F.isnotnull("list_id").cast("long"))
    )
    by_mask = filters.mark(by_list).groupBy("email", *filters.words()).agg(*aggregates)
    return (
        filters.per_filter(by_mask)
        .filter(filters.passes())
        .groupBy(*filters.name_columns, "email")
        .agg(*aggregates)
    )


def count_exclusive_subscribers(list_emails: DataFrame) -> DataFrame:
    """Compute how excluding each list would affect the subscriber count, given the output of :func:`subscriptions`.

    Returns each list's number of ``subscribers``, the number of ``exclusive`` subscribers who are on
    no other list, and ``total_without``, the number of distinct subscribers across all other lists.
    """
    # Subscribers of multiple lists are grouped under a null list_id, so "exclusive" sums to the overall total.
    exclusive_list_id = F.when(F.count("*") == 1, F.min("list_id"))
    by_email = list_emails.groupBy("email").agg(
        exclusive_list_id.alias("list_id"), F.lit(True).alias("person")
    )
    counts = (
        union_all([list_emails, by_email])
        .groupBy("list_id")
        .agg(
            F.count_if(F.isnull("person")).alias("subscribers"),
            F.count("person").alias("exclusive"),
        )
    )
    counts, metrics = materialize_with_metrics(
        counts, "exclusive", everyone=F.zeroifnull(F.sum("exclusive"))
    )
    return counts.filter(F.isnotnull("list_id")).withColumn(
        "total_without", metrics["everyone"] - F.col("exclusive")
    )
