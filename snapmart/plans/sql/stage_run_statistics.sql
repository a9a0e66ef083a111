SELECT pipeline_stage, lower(trim(status)) AS status, count(*) AS executions,
    CAST(sum(records_processed) AS BIGINT) AS records,
    avg(CAST(duration_seconds AS DOUBLE)) AS avg_duration,
    max(CAST(duration_seconds AS DOUBLE)) AS max_duration,
    min(run_timestamp) AS first_run, max(run_timestamp) AS last_run
FROM pipeline_runs
GROUP BY ALL
