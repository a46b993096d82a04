"""End-to-end scrape tests: failure handling, the published table, text output and polling."""

import logging
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from listpulse.operators.families import DATA_FAMILIES
from listpulse.plans import scrapes
from listpulse.sources.database import Database
from listpulse.sources.warehouse import Warehouse
from tests.compare import read_text, collect_sorted_rows
from tests.warehouses import write_warehouse

SETTING = '{"everyone": []}'
FAMILY_NAMES = [family.name for family in DATA_FAMILIES]


def make_modified_database(spark, warehouse_dir, table, transform):
    read_table = Warehouse(spark, warehouse_dir).source_table
    return Database(
        spark,
        lambda name: (
            transform(read_table(name)) if table in (name, "*") else read_table(name)
        ),
    )


def missing(df):
    raise FileNotFoundError("gone")


def fail_on_column_read(column):
    return lambda df: df.withColumn(
        column, F.when(F.isnull("id"), df[column]).otherwise(F.raise_error("torn"))
    )


def test_scrape_duration_reports_elapsed_time_and_sample_count(spark, small_dir):
    start_time = time.monotonic()
    [(metric, series, sample_count, seconds)] = collect_sorted_rows(
        scrapes.scrape_duration_seconds(spark, small_dir)
    )
    assert 0 < seconds <= time.monotonic() - start_time
    assert (metric, series, sample_count) == (
        "scrape_duration_seconds",
        "",
        scrapes.snapshot(spark, small_dir).count(),
    )


def test_failed_scrape_has_no_duration(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, {})
    # Simulate a corrupt Parquet file.
    (tmp_path / "pended.parquet").write_text("not Parquet")
    assert scrapes.scrape_duration_seconds(spark, warehouse_dir).isEmpty()
