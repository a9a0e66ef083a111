SELECT source_path, position_in_top, row_position, id, market_cap
FROM (
    SELECT source_path, row_position, id, market_cap,
        CAST(row_number() OVER (
            PARTITION BY source_path
            ORDER BY market_cap DESC NULLS LAST, id ASC NULLS LAST, row_position
        ) AS INTEGER) AS position_in_top
    FROM clean
)
WHERE position_in_top <= 100
