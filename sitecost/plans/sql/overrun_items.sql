-- Items whose approved executed quantity exceeds their contracted quantity.
WITH e AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty)::DECIMAL(28,6) AS executed_qty
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
)
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, i.qty::DECIMAL(18,6) AS qty, e.executed_qty,
       (e.executed_qty - i.qty)::DECIMAL(29,6) AS overrun_qty
FROM contract_items i
JOIN e ON e.company_id = i.company_id AND e.contract_id = i.contract_id AND e.item_no = i.item_no AND e.input_code = i.input_code
WHERE i.qty > 0 AND e.executed_qty > i.qty
