SELECT franchiseID, month, calls, prompt_tokens, completion_tokens,
       (prompt_tokens + completion_tokens) / nullif(sum(prompt_tokens + completion_tokens) OVER (PARTITION BY month), 0) AS token_share
FROM (
  SELECT franchiseID, CAST(date_trunc('month', processed_at) AS DATE) AS month,
         count(*) AS calls, sum(prompt_tokens) AS prompt_tokens, sum(completion_tokens) AS completion_tokens
  FROM (SELECT DISTINCT * FROM insight_log)
  GROUP BY ALL
)
