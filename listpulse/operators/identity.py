"""Identity resolution: link addresses to people by normalised email and shared user account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.functions import emails
from listpulse.operators.components import connected_components
from listpulse.operators.skew import salted_join
from listpulse.operators.subscribers import is_mailable, is_member
from listpulse.workspace import materialize


def find_email_variants(
    memberships_df: DataFrame, addresses_df: DataFrame
) -> DataFrame:
    """Find duplicate subscribers whose emails differ only in case or leading and trailing spaces."""
    return (
        addresses_df.filter(is_mailable())
        .join(_get_member_address_ids(memberships_df), "id", "left_semi")
        .groupBy(emails.fold(F.col("email")).alias("folded_email"))
        .agg(
            F.count_distinct("email").alias("spellings"),
            F.count("*").alias("addresses"),
            F.min("id").alias("first_address_id"),
        )
        .filter(F.col("spellings") > 1)
    )


def resolve_identities(memberships_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to every address by finding connected components of linked addresses.

    Addresses are linked if they share a ``user_id``, or a normalised email that looks valid.
    ``person_id`` is the person's minimum address id, ``addresses`` is their address count, and
    ``subscribed`` indicates whether any of those addresses belongs to a subscriber.

    Each account's addresses are first collapsed into one node, and nodes that share an email are linked
    only to the minimum node among them. The graph is therefore never larger than the address table.
    """
    accounts_df = addresses_df.groupBy("user_id").agg(F.min("id").alias("account"))
    nodes_df = (
        salted_join(addresses_df, accounts_df, "user_id", salt="id", how="left")
        .join(
            _get_member_address_ids(memberships_df).withColumn("member", F.lit(True)),
            "id",
            "left",
        )
        .select(
            F.col("id").alias("address_id"),
            F.coalesce("account", "id").alias("node"),
            F.when(
                emails.is_plausible(F.col("email")), emails.fold(F.col("email"))
            ).alias("folded"),
            (F.col("member") & is_mailable()).eqNullSafe(True).alias("subscribed"),
        )
    )
    nodes_df = materialize(nodes_df, "accounts")

    email_groups_df = nodes_df.groupBy("folded").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    edges_df = salted_join(
        nodes_df,
        email_groups_df.filter(F.col("least") < F.col("greatest")),
        "folded",
        salt="address_id",
    )
    components_df = salted_join(
        nodes_df,
        connected_components(edges_df, "node", "least"),
        "node",
        salt="address_id",
        how="left",
    )
    assignments_df = components_df.select(
        "address_id", F.coalesce("root", "node").alias("person_id"), "subscribed"
    )
    assignments_df = materialize(assignments_df, "people")

    person_stats_df = assignments_df.groupBy("person_id").agg(
        F.count("*").alias("addresses"), F.bool_or("subscribed").alias("subscribed")
    )
    enriched_df = salted_join(
        assignments_df.drop("subscribed"),
        person_stats_df,
        "person_id",
        salt="address_id",
    )
    return enriched_df.select("address_id", "person_id", "addresses", "subscribed")


def _get_member_address_ids(memberships_df: DataFrame) -> DataFrame:
    return (
        memberships_df.filter(is_member())
        .select(F.col("address_id").alias("id"))
        .distinct()
    )
