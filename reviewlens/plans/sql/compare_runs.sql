WITH c AS (
  SELECT judge,
         count(verdict) FILTER (WHERE run_name = 'eval_v1') AS bs,
         count(*) FILTER (WHERE run_name = 'eval_v1' AND verdict = 'pass') AS bp,
         count(verdict) FILTER (WHERE run_name = 'eval_v2') AS cs,
         count(*) FILTER (WHERE run_name = 'eval_v2' AND verdict = 'pass') AS cp
  FROM judge_verdicts GROUP BY judge
),
j AS (
  SELECT DISTINCT name AS judge FROM judges
),
r AS (
  SELECT j.judge, coalesce(bs, 0) AS bs, coalesce(bp, 0) AS bp, coalesce(cs, 0) AS cs, coalesce(cp, 0) AS cp
  FROM j LEFT JOIN c USING (judge)
)
SELECT judge,
       CASE WHEN bs = 0 THEN 0.0 ELSE bp::double / bs END AS base_rate,
       CASE WHEN cs = 0 THEN 0.0 ELSE cp::double / cs END AS candidate_rate,
       (CASE WHEN cs = 0 THEN 0.0 ELSE cp::double / cs END) - (CASE WHEN bs = 0 THEN 0.0 ELSE bp::double / bs END) AS diff,
       bs AS base_scored, cs AS candidate_scored
FROM r
