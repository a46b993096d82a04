"""Subscriber queries: filters, identity resolution and audience overlap between lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listpulse.jobs.subscribers import (
    export_roster,
    publish_bounce_risk,
    publish_sketches,
)
from listpulse.operators import (
    cover,
    identity,
    overlap,
    similarity,
    sketches,
    subscribers,
)
from listpulse.operators.filters import FilterSet, validate_settings
from listpulse.sources.warehouse import Warehouse
from listpulse.workspace import new_scratch_path

# Addresses registered at or after this time are held out from training and scored by the bounce model.
HOLD_OUT_FROM = datetime(2022, 1, 1)


def filter_setting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored filter setting to catch invalid ones before a scrape uses them."""
    return validate_settings(Warehouse(spark, data_dir).table("filter_setting"))


def filtered_members_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers for each filter of every valid setting; invalid settings are logged."""
    warehouse = Warehouse(spark, data_dir)
    return subscribers.count_filtered_members(
        warehouse.database(), FilterSet.of_settings(warehouse.table("filter_setting"))
    )


def approx_filtered_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one sketch per list and estimate each stored filter's subscriber count from the sketches alone."""
    warehouse = Warehouse(spark, data_dir)
    filters = FilterSet.of_settings(warehouse.table("filter_setting"))
    sketches_df = publish_sketches(
        *warehouse.members_and_addresses(),
        output or new_scratch_path(spark, "sketches"),
    )
    return sketches.estimate_subscribers_by_filter(sketches_df, filters)


def approx_domain_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct subscriber count per mail host."""
    warehouse = Warehouse(spark, data_dir)
    sketches_df = sketches.build_list_sketches(*warehouse.members_and_addresses())
    return sketches.estimate_subscribers_by_domain(
        sketches_df, warehouse.table("mailinglist")
    )


def subscriber_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count memberships by outcome (counted, or the reason for exclusion) for each active filter."""
    warehouse = Warehouse(spark, data_dir)
    filters = FilterSet.parse(warehouse.filter_setting())
    return subscribers.build_subscriber_funnel(
        *warehouse.members_and_addresses(), filters
    )


def subscriber_roster_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the subscriber emails that pass each filter of the active setting."""
    warehouse = Warehouse(spark, data_dir)
    setting = warehouse.filter_setting()
    return export_roster(
        *warehouse.members_and_addresses(),
        setting,
        output or new_scratch_path(spark, "roster"),
    )


def address_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber emails stored as multiple variants that differ only in case or surrounding spaces."""
    return identity.find_email_variants(
        *Warehouse(spark, data_dir).members_and_addresses()
    )


def subscriber_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into identities linked by a shared user ID or normalized email."""
    return identity.resolve_identities(
        *Warehouse(spark, data_dir).members_and_addresses()
    )


def bounce_risk_model(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: datetime = HOLD_OUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Train a bounce risk model on memberships of addresses registered before ``hold_out_from``; score newer ones."""
    memberships_df, addresses_df = Warehouse(spark, data_dir).members_and_addresses()
    return publish_bounce_risk(
        memberships_df,
        addresses_df,
        hold_out_from,
        output or new_scratch_path(spark, "risk"),
    ).scores


def list_exclusive_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's exclusive subscribers and the distinct subscriber total without that list."""
    return subscribers.count_exclusive_subscribers(_load_subscriptions(spark, data_dir))


def list_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of lists with at least ten subscribers in common."""
    return overlap.audience_overlap(_load_subscriptions(spark, data_dir))


def list_audience_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lists into connected components by the Jaccard similarity of their subscribers."""
    return similarity.cluster_similar_lists(_load_subscriptions(spark, data_dir))


def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lists with near-duplicate subscriber sets using MinHash."""
    return similarity.similar_lists(_load_subscriptions(spark, data_dir))


def greedy_list_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten lists to maximize subscriber coverage."""
    return cover.greedy_cover(_load_subscriptions(spark, data_dir))


def _load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.subscriptions(
        *Warehouse(spark, data_dir).members_and_addresses()
    )
