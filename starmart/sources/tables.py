"""Input tables of the sales reporting, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_SHEET = "sales_sheet"
SALES_FEED = "sales_feed"
STAR_LAYOUT = "star_layout"
WORKBOOK_FILES = "workbook_files"


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def sales_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sheet: one row per order line, raw headers such as ``ProductID``."""
    return read_table(spark, folder, SALES_SHEET)


def sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of order lines (upper-case column names)."""
    return read_table(spark, folder, SALES_FEED)


def star_layout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAR_LAYOUT)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """A binary file listing (path, modificationTime, length, content)."""
    return read_table(spark, folder, WORKBOOK_FILES)
