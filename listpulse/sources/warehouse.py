"""Read a warehouse: a directory with a Parquet copy of the server's database and its monitoring data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.sources.database import Database
from listpulse.sources.parquet import read_parquet

# Source tables that the warehouse stores under a different name.
_TABLE_ALIASES = {"member": "membership", "_request": "moderation_request"}

# Source tables that share a warehouse table, with source_table as the discriminator column.
_COMBINED_TABLES = {
    "ban": "list_rule",
    "headermatch": "list_rule",
    "contentfilter": "list_rule",
    "acceptablealias": "list_rule",
    "domain": "counted_row",
    "user": "counted_row",
    "message": "counted_row",
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables in ``folder``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a warehouse table, keeping only the columns present in all of its files."""
        return read_parquet(self.spark, f"{self.folder}/{name}.parquet")

    def source_table(self, name: str) -> DataFrame:
        """Return the rows of a source table, resolving aliases and combined tables."""
        if name in _COMBINED_TABLES:
            return self.table(_COMBINED_TABLES[name]).filter(
                F.col("source_table") == name
            )
        return self.table(_TABLE_ALIASES.get(name, name))

    def database(self) -> Database:
        """Return a :class:`Database` for scraping the warehouse's copy of the source tables."""
        return Database(self.spark, self.source_table, pools=_COMBINED_TABLES)

    def received_samples(self) -> DataFrame:
        """Return the samples that the monitor has received from all sites."""
        return self.table("scrape_sample")

    def members_and_addresses(self) -> tuple[DataFrame, DataFrame]:
        """Return the membership and address tables, which all subscriber queries need."""
        return self.table("membership"), self.table("address")

    def filter_setting(self, name: str = "active") -> str | None:
        """Return the JSON text of the named filter setting, or None if it does not exist."""
        settings_df = self.table("filter_setting")
        row = (
            settings_df.filter(F.col("setting_name") == name)
            .select("setting_json")
            .first()
        )
        return row.setting_json if row else None
