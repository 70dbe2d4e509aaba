"""Access to the raw input tables of one folder, stored as parquet or as headed CSV."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from .csv import ROWS_PER_FILE, read_csv_typed, write_csv

RAW_SCHEMAS = {"shop_users": S.SHOP_USERS, "listing_pages": S.LISTING_PAGES, "action_log": S.ACTION_LOG,
               "stop_words": S.STOP_WORDS, "seg_dict": S.SEG_DICT, "category_personas": S.CATEGORY_PERSONAS,
               "console_accounts": S.CONSOLE_ACCOUNTS}
RAW_TABLES = tuple(RAW_SCHEMAS)
# Whole web pages are long rows.
PAGES_PER_FILE = 1_000


@dataclass
class RawTables:
    """Lazily opened raw tables of one input folder: ``<folder>/<name>.parquet``, or else ``<name>.csv``.

    CSV tables are read with declared column types; their header must name the columns in this order.
    ``instead`` holds tables to use in place of stored ones, such as a part of the log.
    """

    spark: SparkSession
    folder: str
    instead: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.instead:
            return self.instead[name]
        path = f"{self.folder.rstrip('/')}/{name}"
        try:
            return self.spark.read.parquet(f"{path}.parquet")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        return read_csv_typed(self.spark, f"{path}.csv", RAW_SCHEMAS[name])

    def export_csv(self, folder: str) -> None:
        """Write every table as headed CSV, so that ``RawTables`` of ``folder`` gives the same rows."""
        for name, schema in RAW_SCHEMAS.items():
            write_csv(self.table(name).select(*schema.fieldNames()), f"{folder.rstrip('/')}/{name}.csv",
                      rows_per_file=PAGES_PER_FILE if name == "listing_pages" else ROWS_PER_FILE)

    @property
    def shop_users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def action_log(self) -> DataFrame:
        return self.table("action_log")

    @property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @property
    def seg_dict(self) -> DataFrame:
        return self.table("seg_dict")

    @property
    def category_personas(self) -> DataFrame:
        return self.table("category_personas")

    @property
    def console_accounts(self) -> DataFrame:
        return self.table("console_accounts")
