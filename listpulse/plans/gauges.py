"""Standalone queries for each gauge in a scrape, and custom gauges derived from other results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.frames import union_all
from listpulse.functions.labels import make_code_decoder
from listpulse.functions.times import timestamp_ntz_literal
from listpulse.operators import gauges, samples
from listpulse.operators.families import CREATED, FAMILIES, LAST_POST, MetricFamily
from listpulse.operators.filters import FilterSet
from listpulse.operators.subscribers import count_filtered_members
from listpulse.plans import DEFAULT_AS_OF
from listpulse.sources.schemas import ROLES
from listpulse.sources.warehouse import Warehouse


def domains_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the configured mail domains, with or without lists."""
    return _count_gauge(spark, data_dir, "domains_total")


def lists_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lists on each mail host."""
    return _count_gauge(spark, data_dir, "lists_total")


def members_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the memberships by list and role."""
    return _count_gauge(spark, data_dir, "members_total")


def users_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user accounts."""
    return _count_gauge(spark, data_dir, "users_total")


def pending_requests_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests in each list's moderation queue by type."""
    return gauges.count_pending_requests(Warehouse(spark, data_dir).database())


def bouncing_members_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's members who have a positive bounce score."""
    return _count_gauge(spark, data_dir, "bouncing_members_total")


def bounce_events_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's processed and unprocessed bounces."""
    return _count_gauge(spark, data_dir, "bounce_events_total")


def bans_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bans by scope: site-wide or list-level."""
    return _count_gauge(spark, data_dir, "bans_total")


def header_matches_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header match rules across all lists by mail header."""
    return _count_gauge(spark, data_dir, "header_matches_total")


def content_filters_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the content filter rules."""
    return _count_gauge(spark, data_dir, "content_filters_total")


def acceptable_aliases_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the acceptable aliases."""
    return _count_gauge(spark, data_dir, "acceptable_aliases_total")


def lists_emergency_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lists in emergency mode."""
    return _count_gauge(spark, data_dir, "lists_emergency_total")


def addresses_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all address rows, without validating or deduplicating their emails."""
    return _count_gauge(spark, data_dir, "addresses_total")


def addresses_verified_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the address rows that have been verified."""
    return _count_gauge(spark, data_dir, "addresses_verified_total")


def pending_tokens_total(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the confirmation tokens that expire after ``as_of``."""
    return _count_gauge(spark, data_dir, "pending_tokens_total", as_of)


def pending_tokens_expired_total(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the confirmation tokens that expired at or before ``as_of``."""
    return _count_gauge(spark, data_dir, "pending_tokens_expired_total", as_of)


def messages_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored messages."""
    return _count_gauge(spark, data_dir, "messages_total")


def workflow_states_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unfinished subscription workflows at each step."""
    return _count_gauge(spark, data_dir, "workflow_states_total")


def list_last_post_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's last post time in epoch seconds, or 0 if it has no posts."""
    return _timestamp_gauge(spark, data_dir, LAST_POST)


def list_created_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's creation time in epoch seconds, or 0 if it is unknown."""
    return _timestamp_gauge(spark, data_dir, CREATED)


def filtered_members_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribers for each filter in the active configuration; raise if the configuration is invalid."""
    warehouse = Warehouse(spark, data_dir)
    return count_filtered_members(
        warehouse.database(), FilterSet.parse(warehouse.filter_setting())
    )


def gauge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples for three custom gauges: members by bounce score, rules by header, and total bounces."""
    read_table = Warehouse(spark, data_dir).table
    member_labels = ["role", "list_id", "bounce_score"]
    decoders = {"role": make_code_decoder(ROLES)}
    return union_all(
        [
            samples.count_samples(
                read_table("membership"), "members_by_score", member_labels, decoders
            ),
            samples.count_samples(
                read_table("list_rule"), "rules_by_header", ["source_table", "header"]
            ),
            samples.count_samples(read_table("bounceevent"), "bounces_total"),
        ]
    )


def multi_gauge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of both list timestamp gauges from a single table scan."""
    timestamps = gauges.get_list_timestamps(Warehouse(spark, data_dir).database())
    return samples.multi_gauge_samples(
        timestamps, ["list_id"], [LAST_POST.name, CREATED.name]
    )


def _count_gauge(
    spark: SparkSession, data_dir: str, family: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return gauges.count_rows(
        Warehouse(spark, data_dir).database(),
        FAMILIES[family].count,
        timestamp_ntz_literal(as_of),
    )


def _timestamp_gauge(
    spark: SparkSession, data_dir: str, family: MetricFamily
) -> DataFrame:
    timestamps = gauges.get_list_timestamps(Warehouse(spark, data_dir).database())
    return timestamps.select("list_id", F.col(family.name).alias("value"))
