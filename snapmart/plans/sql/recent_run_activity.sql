SELECT run_id, run_timestamp, pipeline_stage, status, records_processed, duration_seconds, error_message
FROM pipeline_runs
ORDER BY run_timestamp DESC, run_id DESC
LIMIT 100
