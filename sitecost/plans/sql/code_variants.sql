-- Item codes missing from the catalog that match a catalog code once trimmed and upper-cased.
WITH counts AS (
  SELECT input_code AS raw_code, count(*) AS items FROM contract_items WHERE input_code IS NOT NULL GROUP BY input_code
), misses AS (
  SELECT * FROM counts c WHERE NOT EXISTS (SELECT 1 FROM input_catalog k WHERE k.input_code = c.raw_code)
)
SELECT m.raw_code::VARCHAR AS raw_code, k.input_code::VARCHAR AS catalog_code, m.items::BIGINT AS items
FROM misses m
JOIN input_catalog k
  ON upper(regexp_replace(m.raw_code, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(k.input_code, '^\s+|\s+$', '', 'g'))
