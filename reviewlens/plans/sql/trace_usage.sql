WITH s AS (
  SELECT DISTINCT ON (trace_id, span_id) * FROM trace_spans WHERE span_type = 'LLM' ORDER BY trace_id, span_id
),
m AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1000.0 AS ms FROM s
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY model, prompt_version, run_name ORDER BY ms) AS rk,
         count(ms) OVER (PARTITION BY model, prompt_version, run_name) AS n
  FROM m
)
SELECT model, prompt_version, run_name, count(*) AS calls,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       sum(prompt_tokens) AS prompt_tokens, sum(completion_tokens) AS completion_tokens,
       min(ms) FILTER (WHERE ms IS NOT NULL AND rk >= ceil(0.5 * n)) AS p50_ms,
       min(ms) FILTER (WHERE ms IS NOT NULL AND rk >= ceil(0.95 * n)) AS p95_ms
FROM r GROUP BY model, prompt_version, run_name
