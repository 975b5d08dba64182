WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
totals AS (SELECT lang, sum(len(w))::HUGEINT AS n FROM words GROUP BY lang),
phrases AS (
    SELECT lang, size, phrase, count(*)::HUGEINT AS f FROM (
        SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
        FROM words, (SELECT unnest([1, 2, 3, 4, 5]) AS size) WHERE len(w) >= size)
    GROUP BY ALL HAVING count(*) >= 100
), candidates AS (
    SELECT * FROM phrases p JOIN totals USING (lang) WHERE size > 1 AND NOT EXISTS (
        SELECT 1 FROM phrases q WHERE q.lang = p.lang AND q.size > p.size AND q.f >= p.f
        AND contains(' ' || q.phrase || ' ', ' ' || p.phrase || ' '))
), cuts AS (SELECT *, string_split(phrase, ' ') AS w, unnest(range(1, size)) AS k FROM candidates),
scored AS (
    SELECT c.lang, c.phrase, c.k, c.f AS a, l.f AS l, r.f AS r, c.n, 1000 * c.f * c.n // (l.f * r.f) AS score
    FROM cuts c JOIN phrases l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[:c.k], ' ')
    JOIN phrases r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[c.k + 1:], ' ')
), weakest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM weakest QUALIFY rank <= 2000
