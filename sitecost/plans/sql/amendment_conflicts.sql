-- Contract input codes whose amendment lines touch several items or tie on the latest number.
WITH g AS (
  SELECT company_id, contract_id, input_code, count(DISTINCT item_no) AS n_items, max(amendment_no) AS mx
  FROM amendment_lines
  GROUP BY company_id, contract_id, input_code
), c AS (
  SELECT g.company_id, g.contract_id, g.input_code, g.n_items, g.mx, count(a.amendment_no) AS lines_at_max
  FROM g
  LEFT JOIN amendment_lines a
    ON a.company_id IS NOT DISTINCT FROM g.company_id AND a.contract_id IS NOT DISTINCT FROM g.contract_id
   AND a.input_code IS NOT DISTINCT FROM g.input_code AND a.amendment_no = g.mx
  GROUP BY g.company_id, g.contract_id, g.input_code, g.n_items, g.mx
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, input_code::VARCHAR AS input_code,
       n_items::BIGINT AS n_items, mx::INTEGER AS max_amendment_no, lines_at_max::BIGINT AS lines_at_max
FROM c
WHERE n_items > 1 OR lines_at_max > 1
