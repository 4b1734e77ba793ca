SELECT v.run_name, v.judge, v.verdict, count(*) AS cnt
FROM judge_verdicts v LEFT JOIN judges j ON j.name = v.judge
WHERE NOT coalesce(list_contains(j.verdicts, v.verdict), false)
GROUP BY v.run_name, v.judge, v.verdict
