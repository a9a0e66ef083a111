"""Readers for the landing tables kept under one folder.

Each table is a Parquet dataset named ``<table>.parquet`` under a root folder
(a file or a folder of part files). Reading is lazy: filters and column
selections made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTE_ROWS = "quote_rows"
RAW_PAYLOADS = "raw_payloads"
LANDED_FILES = "landed_files"
FETCH_REQUESTS = "fetch_requests"
PIPELINE_RUNS = "pipeline_runs"
LISTING_RESPONSES = "listing_responses"
PRICE_THRESHOLDS = "price_thresholds"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quote_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the landed Parquet files, one per asset record (feed fields as text)."""
    return read_table(spark, root, QUOTE_ROWS)


def raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON response bodies, one row per body."""
    return read_table(spark, root, RAW_PAYLOADS)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the landing folders: path, fetch, format, size and mtime."""
    return read_table(spark, root, LANDED_FILES)


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Call log of the market endpoint, failed calls included."""
    return read_table(spark, root, FETCH_REQUESTS)


def pipeline_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run log: one row per stage execution."""
    return read_table(spark, root, PIPELINE_RUNS)


def listing_responses(spark: SparkSession, root: str) -> DataFrame:
    """Saved responses of paged calls that each belong to one listing of the market."""
    return read_table(spark, root, LISTING_RESPONSES)


def price_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Price levels at which users want to be alerted."""
    return read_table(spark, root, PRICE_THRESHOLDS)
