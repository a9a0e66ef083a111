SELECT source_path, row_position, id, current_price,
    CASE WHEN current_price IS NULL THEN 'missing' ELSE 'not_positive' END AS reason
FROM clean
WHERE current_price IS NULL OR current_price <= 0
