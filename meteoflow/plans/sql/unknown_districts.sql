WITH d AS (SELECT district, count(*) AS "rows" FROM (
    SELECT district FROM readings UNION ALL SELECT district FROM archive) GROUP BY district)
SELECT district, "rows",
       EXISTS (SELECT 1 FROM places p WHERE regexp_replace(nfc_normalize(p.name), '^\s+|\s+$', '', 'g')
                                         = regexp_replace(nfc_normalize(d.district), '^\s+|\s+$', '', 'g')) AS near_match
FROM d WHERE district NOT IN (SELECT name FROM places WHERE name IS NOT NULL)
