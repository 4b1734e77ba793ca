WITH d AS (SELECT DISTINCT * FROM insight_log),
r AS (
  SELECT review_id, prompt_version, (processed_at AT TIME ZONE 'UTC')::date AS day,
         bool_or(attempt = 1 AND error IS NULL) AS first_ok,
         bool_or(error IS NULL) AS any_ok,
         count(*) AS calls,
         arg_min(model, (-attempt::bigint, model)) AS model
  FROM d GROUP BY ALL
)
SELECT day, model,
       CASE WHEN first_ok THEN 'first_try' WHEN any_ok THEN 'after_retry' ELSE 'failed' END AS outcome,
       count(*) AS requests, sum(calls) AS calls
FROM r GROUP BY ALL
