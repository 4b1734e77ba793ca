WITH runs AS (SELECT DISTINCT run_name FROM judge_verdicts),
grid AS (SELECT run_name, name AS judge FROM runs CROSS JOIN (SELECT DISTINCT name FROM judges)),
c AS (
  SELECT run_name, judge, count(*) AS n_total, count(verdict) AS n_scored,
         count(*) FILTER (WHERE verdict = 'pass') AS n_pass
  FROM judge_verdicts GROUP BY run_name, judge
)
SELECT g.run_name, g.judge, coalesce(n_total, 0) AS n_total, coalesce(n_scored, 0) AS n_scored,
       coalesce(n_pass, 0) AS n_pass,
       CASE WHEN coalesce(n_scored, 0) = 0 THEN 0.0 ELSE n_pass::double / n_scored END AS pass_rate
FROM grid g LEFT JOIN c USING (run_name, judge)
