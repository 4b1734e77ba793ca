SELECT new_id AS review_id, franchiseID, review_date, review, ingested_at
FROM reviews
