WITH r AS (
  SELECT run_name, output, latency_ms,
         row_number() OVER (PARTITION BY run_name ORDER BY latency_ms) AS rk,
         count(*) OVER (PARTITION BY run_name) AS n
  FROM eval_outputs
)
SELECT run_name, count(*) AS calls, count(*) FILTER (WHERE output IS NULL) AS failed,
       avg(latency_ms) AS mean_ms,
       min(latency_ms) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50_ms,
       min(latency_ms) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95_ms
FROM r GROUP BY run_name
