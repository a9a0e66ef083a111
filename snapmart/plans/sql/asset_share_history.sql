SELECT
    source_path, fetch_id, vs_currency, fetched_at, row_position, id,
    market_cap_rank, market_cap_category, market_cap,
    market_cap / nullif(sum(market_cap) OVER (PARTITION BY source_path), 0) * 100 AS share_pct
FROM clean
QUALIFY market_cap IS NOT NULL
