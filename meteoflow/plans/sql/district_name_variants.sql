WITH raw AS (
    SELECT district AS name, 1 AS r FROM readings
    UNION ALL SELECT district, 1 FROM archive
    UNION ALL SELECT name, 0 FROM places),
n AS (SELECT name, sum(r) AS "rows" FROM raw GROUP BY name),
c AS (SELECT regexp_replace(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS canonical, name, "rows" FROM n)
SELECT canonical, CAST(count(*) AS INTEGER) AS spellings, sum("rows") AS "rows" FROM c GROUP BY canonical HAVING count(*) >= 2
