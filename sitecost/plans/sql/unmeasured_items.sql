-- Billable items with no approved measurement line.
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, i.qty::DECIMAL(18,6) AS qty, i.unit_price::DECIMAL(18,8) AS unit_price
FROM contract_items i
WHERE i.qty <> 0 AND i.unit_price <> 0
  AND NOT EXISTS (SELECT 1 FROM measurement_items l
                  WHERE l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
                    AND l.input_code = i.input_code AND EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2))
