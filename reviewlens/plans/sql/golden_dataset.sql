WITH g AS (SELECT DISTINCT ON (record_id) * FROM golden_set ORDER BY record_id),
n AS (
  SELECT record_id, review, dataset,
         CASE WHEN lower(trim(expected_sentiment)) IN ('positive', 'negative', 'neutral')
              THEN lower(trim(expected_sentiment)) END AS s,
         CASE WHEN expected_topics IS NOT NULL THEN
           list_filter(['product_quality', 'service', 'price', 'atmosphere'],
                       lambda t: list_contains(list_transform(expected_topics, lambda x: lower(trim(x))), t)) END AS t
  FROM g
)
SELECT record_id, review, s AS expected_sentiment, t AS expected_topics, dataset,
       (s IS NOT NULL AND coalesce(len(t) > 0, false)) AS usable
FROM n
