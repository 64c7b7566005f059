-- Executed quantity valued at each measurement status's average price, per billable item and status group.
WITH sums AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, m.status,
         replace((sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14))::VARCHAR, '.', '')::HUGEINT AS n,
         replace((sum(l.qty)::DECIMAL(38,6))::VARCHAR, '.', '')::HUGEINT AS d
  FROM measurement_items l
  LEFT JOIN measurements m ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code, m.status
), ps AS (
  SELECT company_id, contract_id, item_no, input_code, status,
         CASE WHEN d <> 0 THEN (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.00000001 END::DECIMAL(18,8) AS avg_price
  FROM sums
), e AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty) AS executed_qty
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), r AS (
  SELECT i.company_id, i.contract_id, i.item_no, i.input_code, ps.status,
         coalesce(ps.avg_price, i.unit_price)::DECIMAL(18,8) AS effective_price,
         coalesce(e.executed_qty, 0)::DECIMAL(28,6) AS measured_qty
  FROM contract_items i
  LEFT JOIN ps ON ps.company_id = i.company_id AND ps.contract_id = i.contract_id AND ps.item_no = i.item_no
              AND ps.input_code = i.input_code
  LEFT JOIN e ON e.company_id = i.company_id AND e.contract_id = i.contract_id AND e.item_no = i.item_no
             AND e.input_code = i.input_code
  WHERE i.qty <> 0 AND i.unit_price <> 0
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       input_code::VARCHAR AS input_code, status::INTEGER AS status, effective_price, measured_qty,
       round(measured_qty::DECIMAL(19,6) * effective_price, 2)::DECIMAL(38,2) AS measured_value
FROM r
