"""Audit copy: every transformed record with all raw and derived columns.

The audit copy keeps what staging drops (arrival time, 7d and 30d changes,
the nested roi), so a published number can be traced back to its raw input.
It is partitioned by fetch date and fetch (one snapshot per fetch), and
written with dynamic partition overwrite: rewriting a snapshot replaces only
that snapshot's folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.timefn import utc_date
from snapmart.operators.cleaning import clean_records, dedupe_records
from snapmart.schemas import AUDIT_EXTRA_COLUMNS, CLEAN_COLUMNS
from snapmart.settings import DEFAULT, Settings

AUDIT_COLUMNS = CLEAN_COLUMNS[:5] + ["landed_at"] + CLEAN_COLUMNS[5:] + AUDIT_EXTRA_COLUMNS


def audit_rows(quote_rows: DataFrame, run_ts: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Clean rows of every landed record plus the raw fields staging drops."""
    raw = quote_rows
    for name in AUDIT_EXTRA_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("double" if name != "roi" else "string"))
    return clean_records(dedupe_records(raw), run_ts, settings).select(*AUDIT_COLUMNS)


def as_landed_rows(records: DataFrame) -> DataFrame:
    """Records parsed from a JSON body, with the columns that landed Parquet rows have; the body's arrival stands for both times."""
    arrival = F.col("received_at")
    return records.withColumn("fetched_at", arrival).withColumn("landed_at", arrival).withColumnRenamed("record_position", "row_position")


def write_audit(rows: DataFrame, path: str) -> None:
    """Write audit rows partitioned by fetch date and fetch, replacing only the snapshots written."""
    (
        rows.withColumn("fetch_date", utc_date(F.col("fetched_at")))
        .repartition("fetch_date", "fetch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fetch_date", "fetch_id")
        .parquet(path)
    )
