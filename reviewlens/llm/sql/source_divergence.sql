WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
words AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
groups AS (
    SELECT DISTINCT lang, source, false AS whole FROM docs
    UNION ALL SELECT DISTINCT lang, '', true FROM docs
),
counts AS (
    SELECT lang, source, false AS whole, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
    UNION ALL SELECT lang, '', true, term, count(*) FROM words JOIN kept USING (lang, term) GROUP BY ALL
),
dense AS (
    SELECT g.lang, g.source, g.whole, k.term, coalesce(c.n, 0)::HUGEINT AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, whole, term)
),
shares AS (
    SELECT *, 1 + (1000000000 * (n + 1)) // (sum(n) OVER w + count(*) OVER w)::HUGEINT AS p
    FROM dense WINDOW w AS (PARTITION BY lang, source, whole)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum(((x.p - y.p) * (x.p - y.p)) // y.p) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source AND NOT a.whole AND NOT b.whole
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source AND NOT x.whole
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND NOT y.whole AND y.term = x.term
    WHERE x.term IS NULL OR y.term IS NOT NULL
    GROUP BY ALL
),
terms AS (
    SELECT x.lang, x.source, x.term AS item, ((x.p - y.p) * (x.p - y.p)) // y.p AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND y.whole AND NOT x.whole
    WHERE x.n > 0 AND x.p > y.p
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value FROM pairs
    UNION ALL SELECT lang, source, 'term', item, value::BIGINT FROM terms
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM parts
QUALIFY part = 'pair' OR rank <= 200
