WITH latest AS (
  SELECT run_name, record_id, judge, verdict FROM judge_verdicts
  WHERE run_name IN ('eval_v1', 'eval_v2')
  QUALIFY row_number() OVER (PARTITION BY run_name, record_id, judge
                             ORDER BY judged_at DESC, verdict ASC NULLS LAST) = 1
),
keys AS (SELECT DISTINCT record_id, judge FROM latest),
g AS (SELECT DISTINCT ON (record_id) record_id, review FROM golden_set ORDER BY record_id)
SELECT k.record_id, k.judge, sha256(g.review) AS request_hash,
       b.verdict AS base_verdict, c.verdict AS candidate_verdict,
       CASE WHEN b.verdict IS NULL OR c.verdict IS NULL THEN 'unpaired'
            WHEN c.verdict = 'pass' AND b.verdict <> 'pass' THEN 'improved'
            WHEN b.verdict = 'pass' AND c.verdict <> 'pass' THEN 'regressed'
            ELSE 'unchanged' END AS outcome
FROM keys k
LEFT JOIN latest b ON b.run_name = 'eval_v1' AND b.record_id = k.record_id AND b.judge = k.judge
LEFT JOIN latest c ON c.run_name = 'eval_v2' AND c.record_id = k.record_id AND c.judge = k.judge
LEFT JOIN g ON g.record_id = k.record_id
