-- Items whose contract header is missing.
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, i.qty::DECIMAL(18,6) AS qty, i.unit_price::DECIMAL(18,8) AS unit_price
FROM contract_items i
WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.company_id = i.company_id AND c.contract_id = i.contract_id)
