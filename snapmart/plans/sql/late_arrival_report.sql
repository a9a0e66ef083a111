SELECT source_path, fetched_at, first_landed_at, delay_seconds
FROM (
    SELECT source_path, min(fetched_at) AS fetched_at, min(landed_at) AS first_landed_at,
        CAST(floor((epoch_us(min(landed_at)) - epoch_us(min(fetched_at))) / 1000000) AS BIGINT) AS delay_seconds
    FROM quote_rows
    GROUP BY source_path
)
WHERE delay_seconds > 3600
