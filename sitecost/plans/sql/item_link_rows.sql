-- Billable items expanded to one row per non-zero link, with the plan input's description.
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, l.site_id::VARCHAR AS site_id,
       l.plan_input_code::VARCHAR AS plan_input_code, k.description::VARCHAR AS plan_input_description,
       i.qty::DECIMAL(18,6) AS qty, i.unit_price::DECIMAL(18,8) AS unit_price, l.amount::DECIMAL(18,6) AS amount
FROM contract_items i
JOIN plan_links l ON l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
LEFT JOIN input_catalog k ON k.input_code = l.plan_input_code
WHERE i.qty <> 0 AND i.unit_price <> 0 AND l.amount <> 0
