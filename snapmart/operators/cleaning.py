"""Bronze to silver: clean raw feed records into typed staging rows.

Cleaning is a chain of column expressions with no shuffle: numeric coercion,
null defaults, the rank tier, three guarded metrics, text normalisation, date
parsing, a stable record hash and the processing stamp. The only shuffle in a
clean job is the removal of landed copies, keyed by (source_path, row_position).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmart.functions.labels import rank_tier
from snapmart.functions.numeric import double_to_int, guarded_ratio, lenient_double
from snapmart.functions.text import record_hash, strip_unicode
from snapmart.functions.timefn import parse_iso_timestamp, timestamp_literal
from snapmart.schemas import (
    CLEAN_COLUMNS,
    DATE_FIELDS,
    FEED_FIELDS,
    NUMERIC_FIELDS,
    PERCENT_FIELDS,
    RECORD_KEY,
    REQUIRED_FIELDS,
    STAGING_COLUMNS,
)
from snapmart.settings import DEFAULT, Settings


class MissingColumnsError(ValueError):
    """Raised when a source lacks columns that cleaning reads directly."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required columns: " + ", ".join(missing))


def conform_columns(raw: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Fail naming every absent required column; add absent optional feed fields as NULL text."""
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    for name in FEED_FIELDS:
        if name not in present:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    return raw


def _to_double(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.NumericType):
        # NaN is not a number for the pipeline; it becomes NULL like 'NaN' text.
        return F.nanvl(col.cast("double"), F.lit(None).cast("double"))
    return lenient_double(col)


def dedupe_records(raw: DataFrame, by_snapshot: bool = False) -> DataFrame:
    """One row per landed record (rows equal in source_path and row_position are copies
    of one record).

    With ``by_snapshot`` the rows are first hash-partitioned by source_path, so
    the de-duplication and any later per-snapshot aggregate or window share a
    single shuffle. A snapshot is one page (at most a few hundred rows), so
    this partitioning cannot skew.
    """
    if by_snapshot:
        raw = raw.repartition("source_path")
    # Copies are rare, so a map-side partial aggregate would shrink little;
    # a row_number window needs one shuffle and one sort, and unlike an
    # aggregate over every column it lets Catalyst prune unread columns.
    # The earliest-landed copy is kept.
    order = [F.col("landed_at").asc()] if "landed_at" in raw.columns else [F.lit(0)]
    first = F.row_number().over(Window.partitionBy(*RECORD_KEY).orderBy(*order))
    return raw.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def clean_records(raw: DataFrame, run_ts: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Clean feed records: every input row gives one output row, all input columns kept.

    Measures become doubles (unparsable text is NULL), NULL supplies become 0
    and a NULL rank the sentinel. Then the rank tier, 24h volatility, distance
    from the all-time high and turnover are derived; the symbol is upper-cased
    (not trimmed), the name stripped of Unicode whitespace, the date texts
    parsed, and each record gets its identity hash and the run's stamp.
    """
    raw = conform_columns(raw)
    typed = {name: _to_double(raw, name) for name in NUMERIC_FIELDS + PERCENT_FIELDS}
    rank = F.coalesce(double_to_int(typed["market_cap_rank"]), F.lit(settings.rank_sentinel))
    typed["market_cap_rank"] = rank
    typed["total_supply"] = F.coalesce(typed["total_supply"], F.lit(settings.supply_default))
    typed["max_supply"] = F.coalesce(typed["max_supply"], F.lit(settings.supply_default))

    step = raw.withColumn("record_hash", record_hash(F.col("id"), F.col("symbol"))).withColumns(typed)
    step = step.withColumns(
        {
            "symbol": F.upper(F.col("symbol")),
            "name": strip_unicode(F.col("name")),
            **{name: parse_iso_timestamp(F.col(name).cast("string")) for name in DATE_FIELDS},
        }
    )
    price = F.col("current_price")
    return step.withColumns(
        {
            "market_cap_category": rank_tier(F.col("market_cap_rank"), settings),
            "price_volatility_24h": guarded_ratio(F.col("high_24h") - F.col("low_24h"), price, 100.0),
            "distance_from_ath_pct": guarded_ratio(price - F.col("ath"), F.col("ath"), 100.0),
            "volume_to_mcap_ratio": guarded_ratio(F.col("total_volume"), F.col("market_cap")),
            "processed_at": timestamp_literal(run_ts),
        }
    )


def clean_market_snapshot(
    quote_rows: DataFrame, run_ts: datetime, settings: Settings = DEFAULT, by_snapshot: bool = False
) -> DataFrame:
    """Clean rows of landed Parquet records: one per (source_path, row_position),
    with the landing identity followed by the 30 staging columns."""
    return clean_records(dedupe_records(quote_rows, by_snapshot), run_ts, settings).select(*CLEAN_COLUMNS)


def staging_projection(clean: DataFrame) -> DataFrame:
    """The 30 staging columns in table order."""
    return clean.select(*STAGING_COLUMNS)
