"""Readers for the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.timefmt import ts_lit

# Input tables a refresh reads, by name.
INPUT_TABLES = (
    "ledger_updates",
    "feed_pages",
    "landed_files",
    "status_polls",
    "token_prices",
    "native_assets",
    "address_labels",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class LedgerSources:
    """The landed tables under one folder, read lazily.

    With ``loaded_before``, the tables that a refresh reads hold only what had been loaded by then.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loaded_before: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_before = loaded_before

    def _loaded(self, name: str, load_time: str = "modified_timestamp") -> DataFrame:
        table = self.table(name)
        return table if self.loaded_before is None else table.filter(F.col(load_time) < ts_lit(self.loaded_before))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def ledger_updates(self) -> DataFrame:
        return self._loaded("ledger_updates", "inserted_timestamp")

    @property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def status_polls(self) -> DataFrame:
        return self.table("status_polls")

    @property
    def token_prices(self) -> DataFrame:
        return self._loaded("token_prices")

    @property
    def native_assets(self) -> DataFrame:
        return self._loaded("native_assets")

    @property
    def address_labels(self) -> DataFrame:
        return self._loaded("address_labels")


def chain_slice(df: DataFrame, chain: str) -> DataFrame:
    """Rows of a shared multi-chain table that belong to one chain (exact match)."""
    return df.filter(F.col("blockchain") == F.lit(chain))
