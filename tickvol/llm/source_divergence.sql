-- What source_divergence returns for whole documents, as plain SQL.
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row) >= 10
), langs AS (
    SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY ALL
), grouped AS (SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT g.lang, g.source, k.term, k.n AS lang_n, count(u.term)::HUGEINT AS n
    FROM grouped g JOIN kept k USING (lang) LEFT JOIN uses u USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT c.lang, source, term, n,
        1 + 1000000000 * (n + 2) // ((sum(n) OVER (PARTITION BY c.lang, source))::HUGEINT + 2 * v) AS p,
        1 + 1000000000 * (lang_n + 2) // (total + 2 * v) AS q
    FROM counts c JOIN langs USING (lang)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p))
            FROM shares x JOIN shares y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM grouped a JOIN grouped b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
