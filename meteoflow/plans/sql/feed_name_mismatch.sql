WITH n AS (
  SELECT name, fetched_at,
         CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS payload_name
  FROM (SELECT name, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
        FROM replies WHERE feed = 'current' AND status = 200))
SELECT name, payload_name, count(*) AS replies, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')
         = regexp_replace(nfc_normalize(payload_name), '^\s+|\s+$', '', 'g') AS same_after_nfc
FROM n WHERE payload_name IS NOT NULL AND payload_name <> name
GROUP BY name, payload_name
