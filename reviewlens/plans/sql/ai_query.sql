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
),
b AS (
  SELECT new_id, prompt,
         ('0x' || substr(md5(prompt), 1, 2))::int AS b0, ('0x' || substr(md5(prompt), 3, 2))::int AS b1,
         ('0x' || substr(md5(prompt), 5, 2))::int AS b2, ('0x' || substr(md5(prompt), 7, 2))::int AS b3
  FROM p
),
f AS (
  SELECT new_id, prompt, b3,
         CASE WHEN b3 % 32 = 2 THEN 'mixed' WHEN b0 % 10 <= 5 THEN 'positive' WHEN b0 % 10 <= 8 THEN 'negative' ELSE 'neutral' END AS s,
         b1 % 15 + 1 AS mask, b2 % 2 = 1 AS fb
  FROM b
),
j AS (
  SELECT new_id, prompt, b3,
         '{"sentiment":"' || s || '","topics":[' ||
         concat_ws(',', CASE WHEN mask & 1 > 0 THEN '"product_quality"' END, CASE WHEN mask & 2 > 0 THEN '"service"' END,
                        CASE WHEN mask & 4 > 0 THEN '"price"' END, CASE WHEN mask & 8 > 0 THEN '"atmosphere"' END) ||
         '],"actionable_feedback":{"has_feedback":' || CASE WHEN fb THEN 'true' ELSE 'false' END ||
         ',"summary":"' ||
         CASE WHEN fb THEN 'fix ' || CASE WHEN mask & 1 > 0 THEN 'product_quality' WHEN mask & 2 > 0 THEN 'service'
                                         WHEN mask & 4 > 0 THEN 'price' ELSE 'atmosphere' END ELSE '' END || '"}}' AS text
  FROM f
)
SELECT new_id AS review_id,
       CASE WHEN prompt IS NULL THEN NULL
            WHEN b3 % 32 = 0 THEN '```json' || chr(10) || text || chr(10) || '```'
            WHEN b3 % 32 = 1 THEN left(text, 20)
            ELSE text END AS response,
       NULL::varchar AS error
FROM j
