"""Operators over the whole landed history: every snapshot, every asset.

A snapshot is one landed file (source_path). Snapshots are small (one page),
so per-snapshot windows are safe. Assets are not: one asset can hold a large
share of all rows, so per-asset work either aggregates with a map-side
partial step or splits each asset's history into time buckets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.cleaning import clean_market_snapshot
from snapmart.operators.gold import analytics_mart, market_segments, market_summary, with_market_share
from snapmart.functions.timefn import utc_month
from snapmart.schemas import CLEAN_COLUMNS, SNAPSHOT_COLUMNS
from snapmart.settings import DEFAULT, Settings

SNAPSHOT_KEY = ["source_path"]
ASSET_KEY = ["vs_currency", "id"]
# Order of an asset's records: by fetch time, then file, then place in the file.
RECORD_ORDER = ["fetched_at", "source_path", "row_position"]


def clean_history(quote_rows: DataFrame, run_ts: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Clean rows of every landed record, hash-partitioned by snapshot.

    One shuffle on source_path serves the removal of copies and every later
    per-snapshot window or aggregate.
    """
    return clean_market_snapshot(quote_rows, run_ts, settings, by_snapshot=True)


def mart_history(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The analytics mart of every snapshot; a repeated or NULL id is its own row."""
    mart = analytics_mart(
        clean,
        settings,
        snapshot_keys=SNAPSHOT_KEY,
        extra_columns=["fetch_id", "vs_currency", "fetched_at", "row_position"],
    )
    return mart


def segment_history(clean: DataFrame, run_ts: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Segment statistics of every snapshot; an all-unranked snapshot gives no rows."""
    return market_segments(clean, run_ts, settings, snapshot_keys=SNAPSHOT_COLUMNS)


def summary_history(clean: DataFrame) -> DataFrame:
    """The market overview of every snapshot, one row each."""
    return market_summary(clean, snapshot_keys=SNAPSHOT_COLUMNS)


def asset_share_history(clean: DataFrame) -> DataFrame:
    """Every asset's share of its snapshot's total cap, ranked or not."""
    shared = with_market_share(clean, SNAPSHOT_KEY, out="share_pct")
    return shared.where(F.col("market_cap").isNotNull()).select(
        *SNAPSHOT_COLUMNS,
        "row_position",
        "id",
        "market_cap_rank",
        "market_cap_category",
        "market_cap",
        "share_pct",
    )


def mart_label_counts(mart: DataFrame) -> DataFrame:
    """Mart rows per snapshot by price trend and liquidity class, with summed dominance."""
    return mart.groupBy(
        "source_path", "fetch_id", "vs_currency", "price_trend_category", "liquidity_category"
    ).agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_dominance_pct").alias("dominance_pct"),
    )


def top_assets_by_cap(clean: DataFrame, n: int = 100) -> DataFrame:
    """Per snapshot, the n records with the largest cap (NULL caps last), ties by id then position."""
    order = Window.partitionBy(*SNAPSHOT_KEY).orderBy(
        F.col("market_cap").desc_nulls_last(), F.col("id").asc_nulls_last(), F.col("row_position").asc()
    )
    ranked = clean.withColumn("position_in_top", F.row_number().over(order))
    return ranked.where(F.col("position_in_top") <= n).select(
        "source_path", "position_in_top", "row_position", "id", "market_cap"
    )


def with_fetch_month(clean: DataFrame) -> DataFrame:
    """Clean rows with their snapshot columns and the UTC month of the fetch."""
    return clean.select(*SNAPSHOT_COLUMNS, "row_position", *CLEAN_COLUMNS[5:]).withColumn(
        "fetch_month", utc_month(F.col("fetched_at"))
    )


LATEST_STATE_COLUMNS = [
    "vs_currency",
    "id",
    "fetched_at",
    "source_path",
    "row_position",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "market_cap_category",
    "price_change_percentage_24h",
    "volume_to_mcap_ratio",
    "last_updated",
]


def latest_asset_state(records: DataFrame) -> DataFrame:
    """Each asset's newest record per quote currency.

    Newest means the greatest (fetched_at, source_path, row_position), so the
    order of arrival does not matter. The choice is a max over a struct whose
    leading fields are that order: an aggregate with a map-side partial step,
    so a hot asset is reduced on every partition before the shuffle.
    """
    payload = [c for c in LATEST_STATE_COLUMNS if c not in ASSET_KEY]
    newest = (
        records.where(F.col("id").isNotNull())
        .groupBy(*ASSET_KEY)
        .agg(F.max(F.struct(*[F.col(c) for c in payload])).alias("_newest"))
    )
    return newest.select(*ASSET_KEY, *[F.col(f"_newest.{c}").alias(c) for c in payload])


def merge_latest_state(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge newer records into a state table by (vs_currency, id).

    A key's row changes only when an update is newer than what the table
    holds; keys not yet present are inserted.
    """
    incoming = updates.select(*LATEST_STATE_COLUMNS)
    if current is None:
        return latest_asset_state(incoming)
    return latest_asset_state(current.select(*LATEST_STATE_COLUMNS).unionByName(incoming))


def tier_migrations(clean: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every change of an asset's rank tier between consecutive records in one currency.

    A plain lag over each asset would put a hot asset's whole history in one
    task. Instead each asset's records are cut into time buckets: the lag runs
    within (asset, bucket), and the first record of a bucket takes as its
    predecessor the last record of the asset's previous non-empty bucket, found
    on a small per-bucket table.
    """
    bucket = F.floor(F.unix_micros("fetched_at") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    recs = clean.where(F.col("id").isNotNull()).select(
        *ASSET_KEY,
        "fetched_at",
        "source_path",
        "row_position",
        F.col("market_cap_category").alias("tier"),
        bucket.alias("bucket"),
    )
    in_bucket = Window.partitionBy(*ASSET_KEY, "bucket").orderBy(*RECORD_ORDER)
    with_prev = recs.withColumns(
        {
            "prev_tier": F.lag("tier").over(in_bucket),
            "prev_source_path": F.lag("source_path").over(in_bucket),
        }
    )
    last_in_bucket = recs.groupBy(*ASSET_KEY, "bucket").agg(
        F.max(F.struct(*RECORD_ORDER, "tier")).alias("_last")
    )
    across = Window.partitionBy(*ASSET_KEY).orderBy("bucket")
    carry = last_in_bucket.select(
        *ASSET_KEY, "bucket", F.lag("_last").over(across).alias("_carry")
    )
    joined = with_prev.join(carry, on=[*ASSET_KEY, "bucket"], how="left")
    from_tier = F.coalesce(F.col("prev_tier"), F.col("_carry.tier"))
    from_path = F.when(F.col("prev_tier").isNotNull(), F.col("prev_source_path")).otherwise(
        F.col("_carry.source_path")
    )
    return joined.where(from_tier.isNotNull() & (from_tier != F.col("tier"))).select(
        *ASSET_KEY,
        "source_path",
        "row_position",
        "fetched_at",
        from_path.alias("prev_source_path"),
        from_tier.alias("from_category"),
        F.col("tier").alias("to_category"),
    )
