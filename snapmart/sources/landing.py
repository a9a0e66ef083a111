"""The landing folders: listing files and choosing the snapshot a refresh reads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.timefn import timestamp_literal, utc_date

RAW_PREFIX = "raw/"
WATCH_PREFIX = "watch/"
PARQUET = "parquet"
JSON = "json"


class NoRawDataError(RuntimeError):
    """Raised when the raw landing folder holds no Parquet or JSON snapshot."""


class UnsupportedFormatError(ValueError):
    """Raised for a snapshot file that is neither Parquet nor JSON."""


def scan_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """List every file under a landing root as landed_files rows.

    Uses the binaryFile source without reading file contents; paths are made
    relative to the root so they read like ``raw/2024-01-01/crypto_raw_....parquet``.
    The fetch id is taken from an ``_f<digits>`` suffix when the name has one.
    """
    base = root.rstrip("/") + "/"
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape_regex(base.split("://")[-1]), "")
    suffix = F.lower(F.regexp_extract(rel, r"\.([A-Za-z0-9]+)$", 1))
    fetch = F.regexp_extract(rel, r"_f([0-9]+)\.[A-Za-z0-9]+$", 1)
    return listing.select(
        rel.alias("file_path"),
        F.when(fetch != "", fetch.cast("long")).alias("fetch_id"),
        suffix.alias("file_format"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        utc_date(F.col("modificationTime")).alias("ingest_date"),
    )


def _escape_regex(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def latest_snapshot(landed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The raw snapshot file a refresh reads, as a DataFrame of at most one row.

    Only files under ``raw/`` count, and only Parquet or JSON ones; with
    ``as_of``, only files modified at or before it. Any Parquet file beats any
    JSON file; within a format the greatest modified_at wins, ties going to the
    greater path. Size does not matter, so an empty file can win.
    """
    counted = landed.where(
        F.col("file_path").startswith(RAW_PREFIX) & F.col("file_format").isin(PARQUET, JSON)
    )
    if as_of is not None:
        counted = counted.where(F.col("modified_at") <= timestamp_literal(as_of))
    return (
        counted.orderBy(
            (F.col("file_format") == PARQUET).desc(),
            F.col("modified_at").desc(),
            F.col("file_path").desc(),
        )
        .limit(1)
        .select("file_path", "fetch_id", "file_format", "modified_at")
    )


def require_latest_snapshot(landed: DataFrame, as_of: datetime | None = None):
    """The chosen snapshot as a Row; raises NoRawDataError when nothing counts.

    Only this single decision row reaches the driver; it lets the record scan
    filter on a literal path, which Parquet pushes down to row-group statistics.
    """
    row = latest_snapshot(landed, as_of).first()
    if row is None:
        raise NoRawDataError("no raw data: the raw landing folder holds no Parquet or JSON snapshot")
    if row.file_format not in (PARQUET, JSON):
        raise UnsupportedFormatError(f"unsupported format: {row.file_format}")
    return row
