SELECT vs_currency, id, source_path, row_position, fetched_at, prev_source_path,
    from_category, market_cap_category AS to_category
FROM (
    SELECT *,
        lag(market_cap_category) OVER w AS from_category,
        lag(source_path) OVER w AS prev_source_path
    FROM clean
    WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY vs_currency, id ORDER BY fetched_at, source_path, row_position)
)
WHERE from_category IS NOT NULL AND from_category != market_cap_category
