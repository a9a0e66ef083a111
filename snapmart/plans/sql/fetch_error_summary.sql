WITH retry AS (
    SELECT retry_of AS fetch_id, max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS ok
    FROM fetch_requests WHERE retry_of IS NOT NULL GROUP BY retry_of
)
SELECT
    CAST(timezone('UTC', r.requested_at) AS DATE) AS call_date,
    CASE WHEN http_status = 200 THEN 'ok' WHEN http_status IS NULL THEN 'timeout'
         ELSE CAST(http_status AS VARCHAR) END AS outcome,
    count(*) AS calls,
    count(retry.ok) AS retried,
    count(*) FILTER (WHERE retry.ok = 1) AS retry_ok
FROM fetch_requests r LEFT JOIN retry USING (fetch_id)
GROUP BY ALL
