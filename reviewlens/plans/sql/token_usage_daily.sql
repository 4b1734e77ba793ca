WITH d AS (SELECT DISTINCT * FROM insight_log)
SELECT (processed_at AT TIME ZONE 'UTC')::date AS day, model, prompt_version,
       count(*) AS calls, count(error) AS failed,
       sum(prompt_tokens) AS prompt_tokens, sum(completion_tokens) AS completion_tokens,
       avg(latency_ms) AS mean_latency_ms
FROM d GROUP BY ALL
