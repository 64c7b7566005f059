-- Distinct plan inputs per item, input code and link site, for items with a non-zero quantity.
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, l.site_id::VARCHAR AS site_id,
       count(DISTINCT l.plan_input_code)::BIGINT AS n_plan_inputs
FROM contract_items i
LEFT JOIN plan_links l ON l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
WHERE i.qty <> 0
GROUP BY i.company_id, i.contract_id, i.item_no, i.input_code, l.site_id
