"""Histories as stored tables, for backfills and monthly maintenance.

Each function writes all rows it is given and replaces the partitions that they belong
to. So a run over one month or day, or a repeated run, leaves the others as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.timefn import utc_date
from snapmart.operators import checks, cleaning, history, silver
from snapmart.settings import DEFAULT, Settings
from snapmart.sinks.partitions import replace_partitions


def store_monthly_silver(quote_rows: DataFrame, path: str, run_ts: datetime, settings: Settings = DEFAULT) -> None:
    """The cleaned records, with a folder for each month of fetch."""
    replace_partitions(history.with_fetch_month(cleaning.clean_market_snapshot(quote_rows, run_ts, settings)), path, "fetch_month")


def store_mart_history(quote_rows: DataFrame, path: str, run_ts: datetime, settings: Settings = DEFAULT) -> None:
    """The analytics mart of every snapshot, with a folder for each day."""
    marts = history.mart_history(history.clean_history(quote_rows, run_ts, settings), settings)
    replace_partitions(marts.withColumn("snapshot_date", utc_date(F.col("fetched_at"))), path, "snapshot_date")


def store_quarantine(quote_rows: DataFrame, path: str) -> DataFrame:
    """Every defect of the records that can't feed the gold layer, by day of fetch; returns the other records unchanged."""
    passed, defects = checks.quarantine_split(quote_rows)
    replace_partitions(defects.withColumn("fetch_date", utc_date(F.col("fetched_at"))), path, "fetch_date")
    return passed


def store_typed_silver(quote_rows: DataFrame, path: str, quarantine_path: str, run_ts: datetime, settings: Settings = DEFAULT) -> None:
    """The cleaned records in their declared types by month of fetch, and what did not fit or was left out in quarantine."""
    clean = cleaning.clean_market_snapshot(quote_rows, run_ts, settings)
    replace_partitions(history.with_fetch_month(silver.typed_silver_history(clean)), path, "fetch_month")
    issues = silver.typed_silver_issues(clean).withColumn("fetch_date", utc_date(F.col("fetched_at")))
    replace_partitions(issues, quarantine_path, "fetch_date")
