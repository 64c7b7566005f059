-- Codes used by items, plan links or measurement lines that no catalog code equals exactly.
WITH used AS (
  SELECT 'item' AS source, input_code AS code, count(*) AS n FROM contract_items WHERE input_code IS NOT NULL GROUP BY input_code
  UNION ALL
  SELECT 'plan_link', plan_input_code, count(*) FROM plan_links WHERE plan_input_code IS NOT NULL GROUP BY plan_input_code
  UNION ALL
  SELECT 'measurement_line', input_code, count(*) FROM measurement_items WHERE input_code IS NOT NULL GROUP BY input_code
)
SELECT source::VARCHAR AS source, code::VARCHAR AS code, n::BIGINT AS rows
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM input_catalog k WHERE k.input_code = u.code)
