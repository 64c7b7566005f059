-- Rows of each ledger table whose input code the catalog lacks: repaired by trimming and upper case, or still unmatched.
WITH plain AS (
  SELECT upper(regexp_replace(input_code, '^\s+|\s+$', '', 'g')) AS code, count(DISTINCT input_code) AS n FROM input_catalog GROUP BY 1
), codes AS (
  SELECT 'contract_items' AS table_name, input_code AS code FROM contract_items
  UNION ALL
  SELECT 'plan_links' AS table_name, plan_input_code AS code FROM plan_links
  UNION ALL
  SELECT 'measurement_items' AS table_name, input_code AS code FROM measurement_items
  UNION ALL
  SELECT 'progress_records' AS table_name, input_code AS code FROM progress_records
  UNION ALL
  SELECT 'amendment_lines' AS table_name, input_code AS code FROM amendment_lines
), judged AS (
  SELECT table_name, EXISTS (SELECT 1 FROM input_catalog k WHERE k.input_code = c.code) AS known,
         EXISTS (SELECT 1 FROM plain p WHERE p.n = 1 AND p.code = upper(regexp_replace(c.code, '^\s+|\s+$', '', 'g'))) AS alike
  FROM codes c
)
SELECT table_name::VARCHAR AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (NOT known AND alike)::BIGINT AS rows_repaired,
       count(*) FILTER (NOT known AND NOT alike)::BIGINT AS rows_unmatched
FROM judged GROUP BY table_name
