"""Column lists and types of every layer: raw feed, staging, gold and run log."""

from __future__ import annotations

from pyspark.sql import types as T

# Text measures of the feed that are coerced leniently to double, in feed order.
NUMERIC_FIELDS = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "atl",
]

# Percentages the feed sends as numbers; coerced the same way.
PERCENT_FIELDS = ["ath_change_percentage", "atl_change_percentage"]

# ISO-8601 date texts of the feed.
DATE_FIELDS = ["ath_date", "atl_date", "last_updated"]

# Plain text fields of the feed.
TEXT_FIELDS = ["id", "symbol", "name", "image"]

# The 24 feed fields in feed order.
FEED_FIELDS = [
    "id",
    "symbol",
    "name",
    "image",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "ath_date",
    "atl",
    "atl_change_percentage",
    "atl_date",
    "last_updated",
]

# Fields without which cleaning cannot run (they are read directly).
REQUIRED_FIELDS = [
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "total_supply",
    "max_supply",
    "ath",
]

DERIVED_FIELDS = [
    "market_cap_category",
    "price_volatility_24h",
    "distance_from_ath_pct",
    "volume_to_mcap_ratio",
    "processed_at",
    "record_hash",
]

# Staging table: the feed fields followed by the derived ones (30 columns).
STAGING_COLUMNS = FEED_FIELDS + DERIVED_FIELDS

# Columns that identify a landed record and its snapshot.
RECORD_KEY = ["source_path", "row_position"]
SNAPSHOT_COLUMNS = ["source_path", "fetch_id", "vs_currency", "fetched_at"]

# Clean rows keep the landing identity in front of the staging columns.
CLEAN_COLUMNS = ["source_path", "row_position", "fetch_id", "vs_currency", "fetched_at"] + STAGING_COLUMNS

# Raw fields the staging projection drops but the audit copy keeps.
AUDIT_EXTRA_COLUMNS = [
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_30d_in_currency",
    "roi",
]

MART_COLUMNS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "market_dominance_pct",
    "total_volume",
    "price_change_percentage_24h",
    "price_trend_category",
    "market_cap_category",
    "price_volatility_24h",
    "distance_from_ath_pct",
    "volume_to_mcap_ratio",
    "liquidity_category",
    "circulating_supply",
    "max_supply",
    "ath",
    "ath_date",
    "last_updated",
    "processed_at",
]

SEGMENT_COLUMNS = [
    "segment",
    "crypto_count",
    "total_market_cap",
    "avg_price",
    "avg_price_change_24h",
    "avg_volatility",
    "avg_liquidity_ratio",
    "total_volume",
    "best_rank",
    "worst_rank",
    "segment_sentiment",
    "analyzed_at",
]

SUMMARY_COLUMNS = [
    "total_cryptocurrencies",
    "total_market_cap",
    "avg_price_change_24h",
    "gainers",
    "losers",
    "last_updated",
]

ROI_TYPE = T.StructType(
    [
        T.StructField("times", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("percentage", T.DoubleType()),
    ]
)

# Landed Parquet rows as they arrive: feed fields as text, with landing columns.
QUOTE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("row_position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("vs_currency", T.StringType()),
    ]
    + [
        T.StructField(
            c, T.DoubleType() if c in PERCENT_FIELDS else T.StringType()
        )
        for c in FEED_FIELDS
    ]
    + [
        T.StructField("price_change_percentage_7d_in_currency", T.DoubleType()),
        T.StructField("price_change_percentage_30d_in_currency", T.DoubleType()),
        T.StructField("roi", ROI_TYPE),
    ]
)

RAW_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("pipeline_stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("duration_seconds", T.DecimalType(10, 2)),
        T.StructField("error_message", T.StringType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Declared staging types: (column, kind, precision, scale) for decimals and
# (column, "length", max_chars) for text.
DECLARED_TEXT_LENGTHS = {
    "id": 100,
    "symbol": 20,
    "name": 255,
    "market_cap_category": 20,
}
DECLARED_DECIMALS = {
    "current_price": (20, 8),
    "high_24h": (20, 8),
    "low_24h": (20, 8),
    "price_change_24h": (20, 8),
    "ath": (20, 8),
    "atl": (20, 8),
    "market_cap": (30, 2),
    "total_volume": (30, 2),
    "market_cap_change_24h": (30, 2),
    "circulating_supply": (30, 2),
    "total_supply": (30, 2),
    "max_supply": (30, 2),
    "price_change_percentage_24h": (10, 4),
    "market_cap_change_percentage_24h": (10, 4),
    "ath_change_percentage": (10, 4),
    "atl_change_percentage": (10, 4),
    "price_volatility_24h": (10, 4),
    "distance_from_ath_pct": (10, 4),
    "volume_to_mcap_ratio": (10, 6),
}
