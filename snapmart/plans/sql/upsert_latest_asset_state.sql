SELECT vs_currency, id, fetched_at, source_path, row_position, symbol, name, current_price, market_cap,
    market_cap_rank, market_cap_category, price_change_percentage_24h, volume_to_mcap_ratio, last_updated
FROM clean
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vs_currency, id ORDER BY fetched_at DESC, source_path DESC, row_position DESC) = 1
