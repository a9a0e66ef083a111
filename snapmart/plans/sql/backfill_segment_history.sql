, stats AS (
    SELECT
        source_path, fetch_id, vs_currency, fetched_at,
        market_cap_category AS segment,
        count(*) AS crypto_count,
        sum(market_cap) AS total_market_cap,
        avg(current_price) AS avg_price_raw,
        avg(price_change_percentage_24h) AS avg_change_raw,
        avg(price_volatility_24h) AS avg_volatility_raw,
        avg(volume_to_mcap_ratio) AS avg_liquidity_raw,
        sum(total_volume) AS total_volume,
        min(market_cap_rank) AS best_rank,
        max(market_cap_rank) AS worst_rank
    FROM clean
    WHERE market_cap_category != 'unranked'
    GROUP BY source_path, fetch_id, vs_currency, fetched_at, market_cap_category
)
SELECT
    source_path, fetch_id, vs_currency, fetched_at,
    segment, crypto_count, total_market_cap,
    {round8:avg_price_raw} AS avg_price,
    {round2:avg_change_raw} AS avg_price_change_24h,
    {round2:avg_volatility_raw} AS avg_volatility,
    {round4:avg_liquidity_raw} AS avg_liquidity_ratio,
    total_volume, best_rank, worst_rank,
    CASE WHEN avg_change_raw > 0 THEN 'bullish' WHEN avg_change_raw < 0 THEN 'bearish' ELSE 'neutral' END
        AS segment_sentiment,
    TIMESTAMPTZ '2024-07-01 00:00:00+00' AS analyzed_at
FROM stats
