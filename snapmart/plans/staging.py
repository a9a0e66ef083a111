"""Bronze to silver for one refresh: the latest raw snapshot, cleaned into staging rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.cleaning import clean_records, dedupe_records, staging_projection
from snapmart.settings import DEFAULT, Settings
from snapmart.sources.landing import PARQUET, require_latest_snapshot
from snapmart.sources.payloads import parse_market_payloads


def snapshot_records(chosen, quote_rows: DataFrame, raw_payloads: DataFrame) -> DataFrame:
    """Raw records of the chosen snapshot file, one per distinct record.

    A Parquet snapshot's records are the landed rows with that source_path (a
    literal filter that reaches the Parquet scan); a JSON snapshot's are the
    object elements of its body. A body that is not an array gives no rows.
    """
    path = chosen.file_path
    if chosen.file_format == PARQUET:
        return dedupe_records(quote_rows.where(F.col("source_path") == F.lit(path)))
    body = raw_payloads.where(F.col("source_path") == F.lit(path))
    return parse_market_payloads(body)


def staging_rows(
    landed: DataFrame,
    quote_rows: DataFrame,
    raw_payloads: DataFrame,
    run_ts: datetime,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The rows a refresh loads into staging: the latest raw snapshot, cleaned,
    in the 30 staging columns.

    Raises NoRawDataError when the landing folder has no snapshot and
    MissingColumnsError naming every absent required column.
    """
    chosen = require_latest_snapshot(landed, as_of)
    records = snapshot_records(chosen, quote_rows, raw_payloads)
    return staging_projection(clean_records(records, run_ts, settings))
