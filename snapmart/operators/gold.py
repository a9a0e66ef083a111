"""Gold models: the analytics mart, segment statistics and the market summary.

Every model takes cleaned staging rows. Without ``snapshot_keys`` the whole
input is one snapshot, as in a single refresh. With keys (for example
``["source_path"]``) each snapshot is modelled on its own, which backfills a
whole archive in one job:

* the market total becomes a window over the snapshot instead of a one-row
  broadcast; when the input is already hash-partitioned by the snapshot key
  (see ``dedupe_records(by_snapshot=True)``) the window adds no shuffle;
* segment and summary statistics group by the keys, with partial
  aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.labels import UNRANKED, liquidity_class, price_trend, sentiment, tier_order
from snapmart.functions.numeric import round_half_away
from snapmart.functions.timefn import timestamp_literal
from snapmart.schemas import MART_COLUMNS, SEGMENT_COLUMNS, SUMMARY_COLUMNS
from snapmart.settings import DEFAULT, Settings


def with_market_share(
    staging: DataFrame,
    snapshot_keys: Sequence[str] | None = None,
    out: str = "market_dominance_pct",
) -> DataFrame:
    """Add each row's share of its snapshot's total market cap, in percent.

    The total sums every non-NULL cap of the snapshot, ranked or not; a zero
    total gives NULL. Without keys the one-row total is broadcast (its size is
    one row whatever the input); with keys it is a window per snapshot.
    """
    cap = F.col("market_cap")
    if snapshot_keys:
        total = F.sum(cap).over(Window.partitionBy(*snapshot_keys))
        with_total = staging.withColumn("_total_mcap", total)
    else:
        totals = staging.agg(F.sum(cap).alias("_total_mcap"))
        with_total = staging.crossJoin(F.broadcast(totals))
    share = F.try_divide(cap, F.col("_total_mcap")) * F.lit(100.0)
    return with_total.withColumn(out, share).drop("_total_mcap")


def analytics_mart(
    staging: DataFrame,
    settings: Settings = DEFAULT,
    snapshot_keys: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Leading assets with their market dominance, price trend and liquidity class.

    Keeps rows with rank <= top_n and a known cap (a predicate, so tied ranks
    can give more rows than top_n). Dominance divides by the whole snapshot's
    cap, computed before the filter.
    """
    shared = with_market_share(staging, snapshot_keys)
    leading = shared.where(
        (F.col("market_cap_rank") <= settings.mart_top_n) & F.col("market_cap").isNotNull()
    )
    labelled = leading.withColumns(
        {
            "price_trend_category": price_trend(F.col("price_change_percentage_24h"), settings),
            "liquidity_category": liquidity_class(F.col("volume_to_mcap_ratio"), settings),
        }
    )
    keys = list(snapshot_keys or [])
    return labelled.select(*keys, *extra_columns, *MART_COLUMNS)


def order_mart(mart: DataFrame) -> DataFrame:
    """Mart rows as readers see them: by rank, then id."""
    return mart.orderBy(F.col("market_cap_rank").asc(), F.col("id").asc_nulls_last())


def market_segments(
    staging: DataFrame,
    run_ts: datetime,
    settings: Settings = DEFAULT,
    snapshot_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Per ranked tier: counts, totals, rounded means, rank range and sentiment.

    Unranked rows are left out. Means skip NULLs; the sentiment reads the
    unrounded mean change, so a mean of 0.003 shows as 0.0 and is bullish.
    """
    keys = list(snapshot_keys or [])
    ranked = staging.where(F.col("market_cap_category") != UNRANKED)
    stats = ranked.groupBy(*keys, F.col("market_cap_category").alias("segment")).agg(
        F.count(F.lit(1)).alias("crypto_count"),
        F.sum("market_cap").alias("total_market_cap"),
        F.avg("current_price").alias("_avg_price"),
        F.avg("price_change_percentage_24h").alias("_avg_change"),
        F.avg("price_volatility_24h").alias("_avg_volatility"),
        F.avg("volume_to_mcap_ratio").alias("_avg_liquidity"),
        F.sum("total_volume").alias("total_volume"),
        F.min("market_cap_rank").alias("best_rank"),
        F.max("market_cap_rank").alias("worst_rank"),
    )
    out = stats.withColumns(
        {
            "segment_sentiment": sentiment(F.col("_avg_change")),
            "avg_price": round_half_away(F.col("_avg_price"), settings.segment_price_scale),
            "avg_price_change_24h": round_half_away(F.col("_avg_change"), settings.segment_change_scale),
            "avg_volatility": round_half_away(F.col("_avg_volatility"), settings.segment_volatility_scale),
            "avg_liquidity_ratio": round_half_away(F.col("_avg_liquidity"), settings.segment_liquidity_scale),
            "analyzed_at": timestamp_literal(run_ts),
        }
    )
    return out.select(*keys, *SEGMENT_COLUMNS)


def order_segments(segments: DataFrame) -> DataFrame:
    """Segments as readers see them: large, mid, then small cap."""
    return segments.orderBy(tier_order(F.col("segment")), F.col("segment"))


def segment_digest(segments: DataFrame) -> DataFrame:
    """One row: segments_count, total_records, and segments with name, count and sentiment, by name."""
    entry = F.struct(
        F.col("segment").alias("name"), F.col("crypto_count").cast("long").alias("count"), F.col("segment_sentiment").alias("sentiment")
    )
    # There are as many segments as rank tiers, so the list stays short.
    return segments.agg(
        F.count(F.lit(1)).alias("segments_count"),
        F.coalesce(F.sum("crypto_count"), F.lit(0)).cast("long").alias("total_records"),
        F.array_sort(F.collect_list(entry)).alias("segments"),
    )


def _summary_aggregates():
    change = F.col("price_change_percentage_24h")
    return [
        F.count(F.lit(1)).alias("total_cryptocurrencies"),
        F.sum("market_cap").alias("total_market_cap"),
        F.avg(change).alias("avg_price_change_24h"),
        F.count_if(change > 0).alias("gainers"),
        F.count_if(change < 0).alias("losers"),
        F.max("processed_at").alias("last_updated"),
    ]


def market_summary(staging: DataFrame, snapshot_keys: Sequence[str] | None = None) -> DataFrame:
    """The market overview: assets, total cap, mean 24h change, gainers, losers, load time.

    Without keys this is a global aggregate, so it is exactly one row even for
    an empty input. ``last_updated`` is the latest processing stamp, not the
    feed's own last_updated.
    """
    keys = list(snapshot_keys or [])
    if keys:
        return staging.groupBy(*keys).agg(*_summary_aggregates()).select(*keys, *SUMMARY_COLUMNS)
    return staging.agg(*_summary_aggregates()).select(*SUMMARY_COLUMNS)
