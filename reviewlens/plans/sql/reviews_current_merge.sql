WITH d AS (SELECT DISTINCT * FROM reviews),
latest AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY ingested_at DESC, review DESC NULLS LAST) = 1
)
SELECT l.new_id, l.franchiseID, l.review_date, l.review, l.ingested_at,
       (SELECT count(*) FROM d WHERE d.new_id = l.new_id) AS deliveries
FROM latest l
