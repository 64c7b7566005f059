-- Approved executed quantity per item and input code.
SELECT l.company_id::INTEGER AS company_id, l.contract_id::BIGINT AS contract_id, l.item_no::INTEGER AS item_no,
       l.input_code::VARCHAR AS input_code, sum(l.qty)::DECIMAL(28,6) AS executed_qty
FROM progress_records l
WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
