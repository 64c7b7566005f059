-- Billable items of company 44 with no sited link: one row per NULL-site link, or one if unlinked.
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, l.plan_input_code::VARCHAR AS plan_input_code
FROM contract_items i
LEFT JOIN plan_links l ON l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
WHERE i.company_id IN (44) AND i.qty <> 0 AND i.unit_price <> 0 AND l.site_id IS NULL
