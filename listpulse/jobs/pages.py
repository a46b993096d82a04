"""Load saved metrics pages into a history table with parsed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.functions.labels import parse_labels
from listpulse.functions.times import HOUR, floor_time
from listpulse.operators.exposition import DEFAULT_PREFIX, check_prefix
from listpulse.operators.history import SAMPLE_KEY, SCRAPE_KEY
from listpulse.operators.samples import SAMPLES
from listpulse.operators.skew import spread_join, estimate_num_partitions
from listpulse.sinks.tables import ParquetTable
from listpulse.sources.pages import parse_samples, read_page_lines
from listpulse.workspace import cleaning_up, materialize_with_metrics

LABEL_COLUMNS = (
    "domain",
    "list_id",
    "role",
    "type",
    "processed",
    "scope",
    "header",
    "step",
    "filter",
)


class PageHistory:
    """Stores parsed samples in ``<output>/page_samples`` and malformed lines in ``<output>/quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        page_ddl = "site string, snapshot_ts timestamp_ntz"
        hour_ddl = "hour timestamp_ntz"
        sample_ddl = ", ".join(
            [SAMPLES, *(f"`{name}` string" for name in LABEL_COLUMNS)]
        )
        self._spark = spark
        self._samples = ParquetTable(
            spark,
            f"{output}/page_samples",
            f"{page_ddl}, {sample_ddl}, {hour_ddl}",
            "hour",
        )
        self._quarantine = ParquetTable(
            spark,
            f"{output}/quarantine",
            f"{page_ddl}, line string, {hour_ddl}",
            "hour",
        )

    @cleaning_up()
    def load(self, input_dir: str, prefix: str = DEFAULT_PREFIX) -> None:
        """Load the pages in ``input_dir``, overwriting earlier loads of the same pages and preserving all others.

        Samples whose metric name lacks the prefix are skipped. Duplicate samples within a page resolve
        to the maximum value. Missing labels are null.
        """
        parsed_df = parse_samples(
            read_page_lines(self._spark, input_dir), check_prefix(prefix)
        )
        with_hour_df = parsed_df.withColumn(
            "hour", floor_time(F.col("snapshot_ts"), HOUR)
        )
        lines_df, metrics = materialize_with_metrics(
            with_hour_df,
            "page-samples",
            compression="zstd",
            hours=F.collect_set("hour"),
        )
        samples_df = (
            lines_df.filter(F.isnotnull("metric"))
            .repartitionByRange(estimate_num_partitions(lines_df), "hour", *SAMPLE_KEY)
            .groupBy(*SAMPLE_KEY, "hour")
            .agg(F.max("value").alias("value"))
            .withColumn("labels", parse_labels(F.col("series")))
            .withColumns({name: F.col("labels")[name] for name in LABEL_COLUMNS})
        )
        page_keys_df = lines_df.select(SCRAPE_KEY).distinct()
        hours = metrics["hours"]
        for table, incoming_df in (
            (self._samples, samples_df),
            (self._quarantine, lines_df.filter(F.isnotnull("line"))),
        ):
            table.recover()
            unchanged_df = spread_join(
                table.read(hours), page_keys_df, SCRAPE_KEY, "left_anti"
            )
            table.rewrite_partitions(
                unchanged_df.unionByName(incoming_df.select(table.columns)), hours
            )

    def samples(self) -> DataFrame:
        """Return every sample, with one column for each of :data:`LABEL_COLUMNS`."""
        return self._samples.read().drop("hour")

    def quarantine(self) -> DataFrame:
        """Return the ``site``, ``snapshot_ts`` and ``line`` of every line that failed to parse."""
        return self._quarantine.read().drop("hour")
