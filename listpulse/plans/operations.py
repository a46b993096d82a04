"""Diagnostic reports for investigating alerts: lists, hosts, bounces, tokens and referential integrity."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from listpulse.operators import bounces, hosts, lists, profiles, tokens
from listpulse.operators.filters import FilterSet
from listpulse.operators.quality import ForeignKey, audit_foreign_keys
from listpulse.plans import DEFAULT_AS_OF
from listpulse.sources.warehouse import Warehouse

# Foreign keys as (child warehouse table, child column, parent source table, parent column).
LINKS = (
    ("membership", "list_id", "mailinglist", "list_id"),
    ("bounceevent", "list_id", "mailinglist", "list_id"),
    ("list_rule", "list_id", "mailinglist", "list_id"),
    ("membership", "address_id", "address", "id"),
    ("moderation_request", "mailing_list_id", "mailinglist", "id"),
    ("workflowstate", "token", "pended", "token"),
    ("address", "user_id", "user", "id"),
)


def list_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each list's members, staff, bounces, moderation queue, bans and last post time."""
    source = Warehouse(spark, data_dir).source_table
    return lists.build_health_report(
        source("mailinglist"),
        source("member"),
        source("_request"),
        source("bounceevent"),
        source("ban"),
    )


def unmoderated_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists with held messages but no reachable owner or moderator."""
    source = Warehouse(spark, data_dir).source_table
    return lists.unmoderated_queues(
        source("mailinglist"), source("_request"), source("member"), source("address")
    )


def dormant_lists(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find lists with no posts for at least a year, as candidates for closure."""
    source = Warehouse(spark, data_dir).source_table
    return lists.dormant_lists(source("mailinglist"), source("member"), as_of)


def top_bouncing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three lists per mail host, ranked by share of bouncing members."""
    source = Warehouse(spark, data_dir).source_table
    return hosts.top_bouncing_lists(source("mailinglist"), source("member"))


def domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lists, members and distinct subscribers per mail host, with a server-wide total."""
    source = Warehouse(spark, data_dir).source_table
    return hosts.rollup_by_domain(
        source("mailinglist"), source("member"), source("address")
    )


def repeated_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists whose member count is inflated by duplicate membership rows."""
    return lists.repeated_memberships(Warehouse(spark, data_dir).source_table("member"))


def filter_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each list excluded by a stored filter exists, and suggest corrections for misspelled IDs."""
    warehouse = Warehouse(spark, data_dir)
    filters = FilterSet.of_settings(warehouse.table("filter_setting"))
    return lists.audit_exclusions(
        filters, warehouse.source_table("mailinglist"), warehouse.source_table("member")
    )


def list_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lists into five clusters by size, staffing, bounces and moderation backlog."""
    source = Warehouse(spark, data_dir).source_table
    profiles_df = profiles.list_profiles(
        source("mailinglist"), source("member"), source("_request")
    )
    return profiles.cluster_profiles(profiles_df)


def bounces_by_recipient_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bounces by day and recipient domain."""
    return bounces.count_by_recipient_domain(
        Warehouse(spark, data_dir).table("bounceevent")
    )


def approx_frequent_bouncers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients that each account for at least 0.5% of all bounces."""
    return bounces.find_frequent_recipients(
        Warehouse(spark, data_dir).table("bounceevent")
    )


def stuck_workflows(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count workflows by step and token state, showing which can still be confirmed."""
    source = Warehouse(spark, data_dir).source_table
    return tokens.stuck_workflows(source("workflowstate"), source("pended"), as_of)


def token_expiry_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily counts of pending and expired tokens, assuming no cleanup."""
    return tokens.build_expiry_timeline(Warehouse(spark, data_dir).table("pended"))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, dangling and ambiguous foreign keys, which make gauges drop rows or report unknown lists."""
    warehouse = Warehouse(spark, data_dir)
    table = cache(warehouse.table)
    source = cache(warehouse.source_table)
    return audit_foreign_keys(
        [
            ForeignKey(
                f"{child}.{column}", table(child), column, source(parent), parent_column
            )
            for child, column, parent, parent_column in LINKS
        ]
    )
