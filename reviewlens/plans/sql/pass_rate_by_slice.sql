WITH g AS (SELECT DISTINCT ON (record_id) record_id, dataset FROM golden_set ORDER BY record_id)
SELECT v.run_name, v.judge, g.dataset, count(v.verdict) AS n_scored,
       count(*) FILTER (WHERE v.verdict = 'pass') AS n_pass,
       CASE WHEN count(v.verdict) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE v.verdict = 'pass'))::double / count(v.verdict) END AS pass_rate
FROM judge_verdicts v LEFT JOIN g USING (record_id)
GROUP BY v.run_name, v.judge, g.dataset
