, shared AS (
    SELECT *, market_cap / nullif(sum(market_cap) OVER (PARTITION BY source_path), 0) * 100 AS market_dominance_pct
    FROM clean
)
SELECT
    source_path, fetch_id, vs_currency, fetched_at, row_position,
    id, symbol, name, current_price, market_cap, market_cap_rank, market_dominance_pct,
    total_volume, price_change_percentage_24h,
    CASE
        WHEN price_change_percentage_24h > 10 THEN 'strong_gain'
        WHEN price_change_percentage_24h > 0 THEN 'moderate_gain'
        WHEN price_change_percentage_24h > -10 THEN 'moderate_loss'
        ELSE 'strong_loss'
    END AS price_trend_category,
    market_cap_category, price_volatility_24h, distance_from_ath_pct, volume_to_mcap_ratio,
    CASE
        WHEN volume_to_mcap_ratio > 0.5 THEN 'high_liquidity'
        WHEN volume_to_mcap_ratio > 0.1 THEN 'medium_liquidity'
        ELSE 'low_liquidity'
    END AS liquidity_category,
    circulating_supply, max_supply, ath, ath_date, last_updated, processed_at
FROM shared
WHERE market_cap_rank <= 50 AND market_cap IS NOT NULL
