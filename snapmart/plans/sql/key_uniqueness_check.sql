SELECT source_path, id, count(*) AS records,
    CASE WHEN id IS NULL THEN count(*) FILTER (WHERE market_cap_rank <= 50 AND market_cap IS NOT NULL) >= 1
         ELSE count(*) FILTER (WHERE market_cap_rank <= 50 AND market_cap IS NOT NULL) >= 2 END AS blocks_mart
FROM clean
GROUP BY source_path, id
HAVING id IS NULL OR count(*) > 1
