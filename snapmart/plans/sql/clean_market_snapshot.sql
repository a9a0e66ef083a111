SELECT source_path, row_position, fetch_id, vs_currency, fetched_at, {staging_columns}
FROM clean
