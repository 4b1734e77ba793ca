WITH d AS (SELECT DISTINCT * FROM insight_log),
c AS (
  SELECT (processed_at AT TIME ZONE 'UTC')::date AS day, model, prompt_version, error, count(*) AS cnt
  FROM d GROUP BY ALL
),
s AS (
  SELECT *, cnt::double / sum(cnt) OVER (PARTITION BY day, model, prompt_version) AS share FROM c
)
SELECT day, model, prompt_version, error, cnt, share FROM s WHERE error IS NOT NULL
