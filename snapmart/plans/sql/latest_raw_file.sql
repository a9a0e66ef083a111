-- The raw snapshot file a refresh reads: newest Parquet under raw/, else newest JSON.
, latest AS (
    SELECT file_path, fetch_id, file_format, modified_at
    FROM landed_files
    WHERE starts_with(file_path, 'raw/') AND file_format IN ('parquet', 'json')
    ORDER BY (file_format = 'parquet') DESC, modified_at DESC, file_path DESC
    LIMIT 1
),
staging AS (
    SELECT {staging_columns}
    FROM clean
    WHERE source_path = (SELECT file_path FROM latest WHERE file_format = 'parquet')
)
