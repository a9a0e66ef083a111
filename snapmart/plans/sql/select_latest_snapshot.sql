SELECT file_path, fetch_id, file_format, modified_at
FROM landed_files
WHERE starts_with(file_path, 'raw/') AND file_format IN ('parquet', 'json')
ORDER BY (file_format = 'parquet') DESC, modified_at DESC, file_path DESC
LIMIT 1
