"""Publish subscriber rosters, per-list sketches and bounce risk scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.operators import risk
from listpulse.operators.filters import FilterSet
from listpulse.operators.sketches import build_list_sketches
from listpulse.operators.subscribers import roster
from listpulse.sinks.tables import ParquetTable, publish
from listpulse.workspace import cleaning_up

log = logging.getLogger(__name__)

_ROSTER_SCHEMA = "filter string, email string, memberships bigint, lists bigint, first_verified_on timestamp_ntz"


@dataclass(frozen=True)
class RiskReport:
    """Holdout ``scores`` and their ROC AUC, which is None when undefined."""

    scores: DataFrame
    area_under_roc: float | None


def export_roster(
    memberships: DataFrame,
    addresses: DataFrame,
    filter_setting: str | None,
    output: str,
) -> DataFrame:
    """Overwrite ``<output>/roster`` with the emails for each filter, partitioned by filter.

    An invalid filter setting raises before any data is read. Returns the stored roster.
    """
    filters = FilterSet.parse(filter_setting)
    roster_df = roster(memberships, addresses, filters).withColumn(
        "folder", _folder_name(F.col("filter"))
    )
    _get_roster_table(memberships.sparkSession, output).overwrite(roster_df)
    return read_roster(memberships.sparkSession, output)


def read_roster(
    spark: SparkSession, output: str, filter_name: str | None = None
) -> DataFrame:
    """Read an exported roster. If ``filter_name`` is given, only that filter's partition is scanned."""
    roster_df = _get_roster_table(spark, output).read()
    if filter_name is not None:
        roster_df = roster_df.filter(
            F.col("folder") == _folder_name(F.lit(filter_name))
        )
    return roster_df.drop("folder")


def publish_sketches(
    memberships: DataFrame, addresses: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``<output>/sketches`` with one subscriber sketch per list and return the stored table."""
    return publish(build_list_sketches(memberships, addresses), f"{output}/sketches")


@cleaning_up()
def publish_bounce_risk(
    memberships: DataFrame, addresses: DataFrame, hold_out_from: datetime, output: str
) -> RiskReport:
    """Train on addresses registered before ``hold_out_from`` and score the memberships of newer addresses.

    Overwrites ``<output>/risk`` with the scores, logs their ROC AUC and returns both.
    """
    examples_df = risk.build_labeled_examples(memberships, addresses, hold_out_from)
    model = risk.fit(examples_df.filter(~F.col("held_out")))
    predictions_df = model.score(examples_df.filter("held_out")).select(
        "membership_id", "bouncing", "risk"
    )
    scores_df = publish(predictions_df, f"{output}/risk")
    report = RiskReport(scores_df, risk.area_under_roc(scores_df))
    log.info("Held-out area under the ROC curve: %s", report.area_under_roc)
    return report


def _get_roster_table(spark: SparkSession, output: str) -> ParquetTable:
    return ParquetTable(
        spark, f"{output}/roster", f"{_ROSTER_SCHEMA}, folder string", "folder"
    )


def _folder_name(filter_name: Column) -> Column:
    """Build a partition value from a slug and a hash, since filter names may be empty, long or unsafe in paths."""
    slug = F.substring(F.regexp_replace(filter_name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("-", slug, F.hex(F.xxhash64(filter_name)))
