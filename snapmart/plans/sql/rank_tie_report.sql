SELECT source_path, market_cap_rank, count(DISTINCT id) AS assets, count(*) AS records
FROM clean
WHERE market_cap_rank != 999
GROUP BY source_path, market_cap_rank
HAVING count(DISTINCT id) >= 2
