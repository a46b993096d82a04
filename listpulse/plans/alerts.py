"""Health alerts over the received samples in ``scrape_sample``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listpulse.jobs.alerts import publish_alerts
from listpulse.operators import alerts
from listpulse.sources.warehouse import Warehouse
from listpulse.workspace import new_scratch_path


def alert_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate all six alert rules for every site and publish a single alerts table."""
    return publish_alerts(
        Warehouse(spark, data_dir).received_samples(),
        output or new_scratch_path(spark, "alerts"),
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alert firings into incidents with a start time, end time and peak value."""
    return alerts.build_incidents(Warehouse(spark, data_dir).received_samples())


def alert_collection_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed scrapes."""
    return alerts.evaluate(
        Warehouse(spark, data_dir).received_samples(), rules=[alerts.COLLECTION_DOWN]
    )


def alert_list_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scrapes at which a site had a list in emergency mode."""
    return alerts.evaluate(
        Warehouse(spark, data_dir).received_samples(), rules=[alerts.LIST_EMERGENCY]
    )


def alert_held_queue_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists whose queue of held messages keeps growing."""
    return alerts.evaluate(
        Warehouse(spark, data_dir).received_samples(), rules=[alerts.HELD_QUEUE_GROWING]
    )


def alert_bounce_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in a list's bouncing member count."""
    return alerts.evaluate(
        Warehouse(spark, data_dir).received_samples(), rules=[alerts.BOUNCE_SPIKE]
    )


def alert_expired_tokens_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose expired token count keeps growing."""
    return alerts.evaluate(
        Warehouse(spark, data_dir).received_samples(),
        rules=[alerts.EXPIRED_TOKENS_GROWING],
    )


def alert_workflows_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workflow steps whose backlog keeps growing."""
    return alerts.evaluate(
        Warehouse(spark, data_dir).received_samples(), rules=[alerts.WORKFLOWS_GROWING]
    )
