WITH g AS (SELECT DISTINCT ON (record_id) * FROM golden_set ORDER BY record_id),
n AS (
  SELECT dataset,
         CASE WHEN lower(trim(expected_sentiment)) IN ('positive', 'negative', 'neutral') THEN lower(trim(expected_sentiment))
              WHEN expected_sentiment IS NOT NULL THEN 'invalid' END AS s,
         coalesce(list_filter(['product_quality', 'service', 'price', 'atmosphere'],
                  lambda t: list_contains(list_transform(expected_topics, lambda x: lower(trim(x))), t)), []) AS t
  FROM g
),
sizes AS (SELECT dataset, count(*) AS records FROM n GROUP BY dataset),
labels AS (
  SELECT dataset, 'sentiment' AS kind, s AS label, count(*) AS cnt FROM n GROUP BY dataset, s
  UNION ALL
  SELECT dataset, 'topic' AS kind, topic AS label, count(*) AS cnt
  FROM (SELECT dataset, unnest(t) AS topic FROM n) GROUP BY dataset, topic
)
SELECT l.dataset, l.kind, l.label, l.cnt, l.cnt::double / s.records AS share
FROM labels l JOIN sizes s USING (dataset)
