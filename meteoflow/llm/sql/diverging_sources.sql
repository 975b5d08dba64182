WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), used AS (SELECT id, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term FROM used GROUP BY ALL HAVING count(DISTINCT id) >= 30),
groups AS (SELECT DISTINCT lang, source FROM texts),
sizes AS (SELECT lang, (SELECT count(*) FROM kept k WHERE k.lang = l.lang) AS v FROM (SELECT DISTINCT lang FROM texts) l),
counts AS (
    SELECT g.lang, g.source, k.term, count(u.id)::HUGEINT AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n, sum(n) OVER (PARTITION BY lang, source) AS total, v,
           1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p
    FROM counts JOIN sizes USING (lang)
), usual AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * any_value(v)) AS q
    FROM shares GROUP BY lang, term
), pairs AS (
    SELECT a.lang, a.source, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
), above AS (SELECT lang, source, term AS item, p - q AS value FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank FROM pairs
UNION ALL
SELECT lang, source, 'term', item, value::BIGINT, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank
FROM above QUALIFY rank <= 50
