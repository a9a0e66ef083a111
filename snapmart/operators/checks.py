"""Data checks: each returns the violations (or counts) as a DataFrame.

Spark's catalog does not enforce keys, NOT NULL or CHECK constraints on
Parquet, so the staging table's declared rules are queries that list what
breaks them. Snapshot-level checks group by source_path, which is never
skewed (a snapshot is one page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.numeric import decimal_overflow_bound, lenient_double, round_half_away
from snapmart.functions.text import is_blank
from snapmart.operators.cleaning import dedupe_records
from snapmart.operators.gold import analytics_mart, market_segments
from snapmart.schemas import DECLARED_DECIMALS, DECLARED_TEXT_LENGTHS
from snapmart.settings import DEFAULT, Settings


def _in_mart(settings: Settings) -> Column:
    return (F.col("market_cap_rank") <= settings.mart_top_n) & F.col("market_cap").isNotNull()


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    return counted.where((F.col("records") > 1) | null_key)


def assert_unique_key(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise KeyViolationError when any key value is NULL or repeated."""
    bad = key_violations(df, keys).limit(1).collect()
    if bad:
        raise KeyViolationError(f"{what}: key {keys} is NULL or repeated, e.g. {bad[0].asDict()}")


class KeyViolationError(RuntimeError):
    """Raised before publishing a table whose key is NULL or repeated."""


def key_uniqueness_check(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per snapshot, asset ids that are NULL or held by more than one record.

    blocks_mart is true when the mart of that snapshot would fail its key
    check: two of the records fall in the mart, or one does with a NULL id.
    """
    grouped = clean.groupBy("source_path", "id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_in_mart(settings)).alias("_in_mart"),
    )
    bad = grouped.where(F.col("id").isNull() | (F.col("records") > 1))
    blocks = F.when(F.col("id").isNull(), F.col("_in_mart") >= 1).otherwise(F.col("_in_mart") >= 2)
    return bad.select("source_path", "id", "records", blocks.alias("blocks_mart"))


def _null_count_map(fields: list[str]) -> Column:
    pairs = []
    for f in fields:
        pairs += [F.lit(f), F.count_if(F.col(f).isNull())]
    return F.create_map(*pairs)


def required_fields_check(quote_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Missing required fields per landed snapshot and in the run log.

    Blank text is not NULL. Every listed field appears in the map, with 0 when
    nothing is missing.
    """
    records = dedupe_records(quote_rows.select("source_path", "row_position", "landed_at", "id", "symbol", "name"))
    per_snapshot = records.groupBy(F.col("source_path").alias("object")).agg(
        F.count(F.lit(1)).alias("records"),
        _null_count_map(["id", "symbol", "name"]).alias("null_counts"),
    )
    log = runs.agg(
        F.count(F.lit(1)).alias("records"),
        _null_count_map(["run_timestamp", "pipeline_stage", "status"]).alias("null_counts"),
    ).select(F.lit("pipeline_runs").alias("object"), "records", "null_counts")
    return per_snapshot.unionByName(log)


def rank_validity_check(clean: DataFrame) -> DataFrame:
    """Records breaking the rule rank > 0 or rank = sentinel (no rank is NULL after cleaning)."""
    return clean.where(F.col("market_cap_rank") <= 0).select(
        "source_path", "row_position", "id", "market_cap_rank"
    )


def declared_type_conformance(clean: DataFrame) -> DataFrame:
    """One row per (record, column) whose value does not fit the declared staging type.

    A number fits numeric(p, s) when, rounded half away from zero to s
    decimals, its absolute value is below 10^(p - s); text fits when it has
    at most n code points; NULL always fits.
    """
    checks = []
    for name, (precision, scale) in DECLARED_DECIMALS.items():
        value = F.col(name)
        bad = value.isNotNull() & (F.abs(value) >= F.lit(decimal_overflow_bound(precision, scale)))
        checks.append(F.struct(F.lit(name).alias("column_name"), bad.alias("bad"), value.cast("string").alias("value_text")))
    for name, max_chars in DECLARED_TEXT_LENGTHS.items():
        value = F.col(name)
        bad = value.isNotNull() & (F.length(value) > max_chars)
        checks.append(F.struct(F.lit(name).alias("column_name"), bad.alias("bad"), value.alias("value_text")))
    misfits = F.filter(F.array(*checks), lambda check: check["bad"])
    # Filtering afterwards keeps the optimizer from repeating every column's cleaning in a filter before it.
    found = clean.select("source_path", "row_position", F.inline_outer(misfits)).drop("bad")
    return found.where(F.col("column_name").isNotNull())


def freshness_check(clean: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """Per snapshot: newest quote time and whether quotes are older than max_age before the fetch."""
    cutoff = F.col("fetched_at") - F.make_dt_interval(secs=F.lit(max_age_seconds))
    stale_row = F.col("last_updated").isNull() | (F.col("last_updated") < cutoff)
    per = clean.groupBy("source_path").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.max("last_updated").alias("newest_quote"),
        F.count_if(stale_row).alias("stale_records"),
    )
    snap_cutoff = F.col("fetched_at") - F.make_dt_interval(secs=F.lit(max_age_seconds))
    stale = F.col("newest_quote").isNull() | (F.col("newest_quote") < snap_cutoff)
    return per.select("source_path", "fetched_at", "newest_quote", "stale_records", stale.alias("stale"))


def price_range_check(clean: DataFrame, min_price: float | None = None, max_price: float | None = None) -> DataFrame:
    """Records whose price is missing, not positive, or outside the given bounds (first reason wins)."""
    price = F.col("current_price")
    reason = F.when(price.isNull(), F.lit("missing")).when(price <= 0, F.lit("not_positive"))
    if min_price is not None:
        reason = reason.when(price < F.lit(float(min_price)), F.lit("below_min"))
    if max_price is not None:
        reason = reason.when(price > F.lit(float(max_price)), F.lit("above_max"))
    return (
        clean.select("source_path", "row_position", "id", "current_price", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rank_tie_report(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ranks shared by two or more distinct ids within a snapshot (the sentinel excluded)."""
    ranked = clean.where(F.col("market_cap_rank") != settings.rank_sentinel)
    per = ranked.groupBy("source_path", "market_cap_rank").agg(
        F.count_distinct("id").alias("assets"),
        F.count(F.lit(1)).alias("records"),
    )
    return per.where(F.col("assets") >= 2)


# Quarantine reasons, one per defect.
MISSING_ID = "missing_id"
MISSING_SYMBOL = "missing_symbol"
MISSING_NAME = "missing_name"
BAD_PRICE = "bad_price"
BAD_RANK = "bad_rank"
HIGH_BELOW_LOW = "high_below_low"


def _text(name: str) -> Column:
    return F.col(name).cast("string")


def record_defects(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (raw record, defect) with the offending text, and the columns named in keep."""
    price = lenient_double(F.col("current_price"))
    rank = lenient_double(F.col("market_cap_rank"))
    high = lenient_double(F.col("high_24h"))
    low = lenient_double(F.col("low_24h"))
    defects = [
        (F.col("id").isNull(), MISSING_ID, F.lit(None).cast("string")),
        (is_blank(F.col("symbol")), MISSING_SYMBOL, F.col("symbol")),
        (is_blank(F.col("name")), MISSING_NAME, F.col("name")),
        (F.col("current_price").isNotNull() & price.isNull(), BAD_PRICE, _text("current_price")),
        (
            F.col("market_cap_rank").isNotNull() & (rank.isNull() | (rank <= 0)),
            BAD_RANK,
            _text("market_cap_rank"),
        ),
        (high.isNotNull() & low.isNotNull() & (high < low), HIGH_BELOW_LOW, F.concat_ws(" < ", _text("high_24h"), _text("low_24h"))),
    ]
    structs = [
        F.struct(cond.alias("bad"), F.lit(reason).alias("reason"), value.alias("raw_value"))
        for cond, reason, value in defects
    ]
    found = F.filter(F.array(*structs), lambda defect: F.coalesce(defect["bad"], F.lit(False)))
    return raw.select("source_path", "row_position", *keep, F.inline(found)).drop("bad")


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed records into (clean to load, defects): the first keeps records
    with no defect unchanged; the second lists every defect of the others, with the time of the fetch."""
    records = dedupe_records(raw)
    defects = record_defects(records, ("fetched_at",))
    passed = records.join(defects.select("source_path", "row_position").distinct(), ["source_path", "row_position"], "left_anti")
    return passed, defects


# --- checks on one refresh's staging rows ------------------------------------


def load_freshness(staging: DataFrame) -> DataFrame:
    """How many rows staging holds and when they were last processed (one row)."""
    return staging.agg(F.count(F.lit(1)).alias("records"), F.max("processed_at").alias("last_updated"))


def _count(df: DataFrame, label_col: str, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(label).alias(label_col), "records")


def layer_row_counts(staging: DataFrame, run_ts, settings: Settings = DEFAULT) -> DataFrame:
    """Row counts of the staging table and the two gold tables a refresh publishes."""
    return (
        _count(staging, "table_name", "staging_crypto_market")
        .unionByName(_count(analytics_mart(staging, settings), "table_name", "crypto_analytics_mart"))
        .unionByName(_count(market_segments(staging, run_ts, settings), "table_name", "market_segment_analysis"))
    )


def layer_reconciliation(
    staging: DataFrame,
    run_ts,
    expected_staged: int = 100,
    expected_mart: int = 50,
    expected_segments: int = 3,
    expected_missing: int = 0,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Compare one refresh's layer counts with expectations: check, expected, actual, passed."""
    missing = staging.where(
        F.col("symbol").isNull() | F.col("name").isNull() | F.col("processed_at").isNull()
    )
    parts = [
        ("staged_rows", staging, expected_staged),
        ("mart_rows", analytics_mart(staging, settings), expected_mart),
        ("segments", market_segments(staging, run_ts, settings), expected_segments),
        ("missing_required", missing, expected_missing),
    ]
    out = None
    for name, df, expected in parts:
        row = df.agg(F.count(F.lit(1)).alias("actual")).select(
            F.lit(name).alias("check"), F.lit(expected).cast("long").alias("expected"), "actual"
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


def metric_spot_check(staging: DataFrame, top_rank: int = 5) -> DataFrame:
    """Derived metrics of the leading staged assets: volatility to 2 places, turnover to 4."""
    return staging.where(F.col("market_cap_rank") <= top_rank).select(
        "id",
        "symbol",
        "market_cap_rank",
        round_half_away(F.col("price_volatility_24h"), 2).alias("volatility"),
        round_half_away(F.col("volume_to_mcap_ratio"), 4).alias("turnover"),
    )


def _numbered(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    # The limit runs first (a top-k per partition, then a merge); the
    # single-partition window only numbers those n rows.
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank_order", F.row_number().over(Window.orderBy(*order)).cast("int"))


def staging_leaders(staging: DataFrame, n: int = 5) -> DataFrame:
    """The first n staged assets by rank, then id (NULL last), then record hash."""
    order = [F.col("market_cap_rank").asc(), F.col("id").asc_nulls_last(), F.col("record_hash").asc()]
    return _numbered(staging, order, n).select(
        "rank_order", "symbol", "name", "current_price", "market_cap_category"
    )


def dominance_leaders(staging: DataFrame, n: int = 10, settings: Settings = DEFAULT) -> DataFrame:
    """The first n mart assets by rank then id, with dominance to 2 places and trend."""
    mart = analytics_mart(staging, settings)
    order = [F.col("market_cap_rank").asc(), F.col("id").asc_nulls_last()]
    return _numbered(mart, order, n).select(
        "rank_order",
        "symbol",
        "name",
        round_half_away(F.col("market_dominance_pct"), 2).alias("dominance"),
        "price_trend_category",
    )
