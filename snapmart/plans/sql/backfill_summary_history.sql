SELECT
    source_path, fetch_id, vs_currency, fetched_at,
    count(*) AS total_cryptocurrencies,
    sum(market_cap) AS total_market_cap,
    avg(price_change_percentage_24h) AS avg_price_change_24h,
    count(*) FILTER (WHERE price_change_percentage_24h > 0) AS gainers,
    count(*) FILTER (WHERE price_change_percentage_24h < 0) AS losers,
    max(processed_at) AS last_updated
FROM clean
GROUP BY source_path, fetch_id, vs_currency, fetched_at
