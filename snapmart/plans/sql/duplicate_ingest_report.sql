SELECT * FROM (
    SELECT 'quote_rows' AS table_name, source_path, count(*) AS rows,
        count(DISTINCT row_position) AS distinct_records,
        count(*) - count(DISTINCT row_position) AS extra_rows
    FROM quote_rows GROUP BY source_path
    UNION ALL
    SELECT 'raw_payloads', source_path, count(*), 1, count(*) - 1
    FROM raw_payloads GROUP BY source_path
)
WHERE extra_rows > 0
