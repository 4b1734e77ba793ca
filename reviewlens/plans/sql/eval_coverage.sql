WITH gold AS (SELECT DISTINCT record_id FROM golden_set),
per AS (
  SELECT run_name, record_id, count(*) AS rows, arg_max(output, evaluated_at) IS NULL AS last_failed
  FROM eval_outputs GROUP BY run_name, record_id
),
marked AS (
  SELECT p.*, g.record_id IS NOT NULL AS is_golden FROM per p LEFT JOIN gold g USING (record_id)
)
SELECT run_name,
       (SELECT count(*) FROM gold) AS n_golden,
       (SELECT count(*) FROM gold) - count(*) FILTER (WHERE is_golden) AS missing,
       count(*) FILTER (WHERE is_golden AND last_failed) AS failed,
       count(*) FILTER (WHERE rows > 1) AS repeated,
       count(*) FILTER (WHERE NOT is_golden) AS unknown
FROM marked GROUP BY run_name
