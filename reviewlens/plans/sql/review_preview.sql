WITH latest AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY ingested_at DESC, review DESC NULLS LAST) = 1
)
SELECT new_id AS review_id, franchiseID, review_date, review
FROM latest ORDER BY new_id LIMIT 50
