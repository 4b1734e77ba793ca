WITH latest AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY ingested_at DESC, review DESC NULLS LAST) = 1
),
days AS (
  SELECT (review_date AT TIME ZONE 'UTC')::date AS day, ingested_at AT TIME ZONE 'UTC' AS ing
  FROM latest WHERE review_date IS NOT NULL
)
SELECT day,
       count(*) FILTER (WHERE ing < (day + 2)::timestamp) AS on_time,
       count(*) FILTER (WHERE ing >= (day + 2)::timestamp) AS late,
       count(*) AS total,
       (count(*) FILTER (WHERE ing >= (day + 2)::timestamp))::double / count(*) AS late_share
FROM days GROUP BY day
