-- Approved quantity-weighted average unit price per item and input code, rounded exactly to 8 places.
WITH sums AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code,
         sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14) AS total,
         sum(l.qty)::DECIMAL(38,6) AS qty_sum
  FROM measurement_items l
  WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), ints AS (
  SELECT *, replace(total::VARCHAR, '.', '')::HUGEINT AS n, replace(qty_sum::VARCHAR, '.', '')::HUGEINT AS d
  FROM sums
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       input_code::VARCHAR AS input_code, total AS measured_total,
       CASE WHEN d <> 0 THEN
         (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.00000001
       END::DECIMAL(18,8) AS avg_price
FROM ints
