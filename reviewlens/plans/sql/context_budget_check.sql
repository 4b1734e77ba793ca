WITH t AS (
  SELECT template FROM prompt_log WHERE name = 'bakery.review_insights'
  QUALIFY row_number() OVER (ORDER BY seq) = 1
),
latest AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY ingested_at DESC, review DESC NULLS LAST) = 1
),
p AS (
  SELECT new_id, split_part(t.template, '{{review}}', 1) || review || split_part(t.template, '{{review}}', 2) AS prompt
  FROM latest, t
)
SELECT new_id AS review_id, length(prompt) AS prompt_chars, ceil(length(prompt) / 4)::bigint AS est_tokens,
       ceil(length(prompt) / 4) > 4096 AS over_limit
FROM p
