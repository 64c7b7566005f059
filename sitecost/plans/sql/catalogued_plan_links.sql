-- Plan links whose plan input has a catalog description, with that description.
SELECT l.company_id::INTEGER AS company_id, l.contract_id::BIGINT AS contract_id, l.item_no::INTEGER AS item_no,
       l.site_id::VARCHAR AS site_id, l.plan_input_code::VARCHAR AS plan_input_code,
       k.description::VARCHAR AS plan_input_description, l.plan_service::VARCHAR AS plan_service,
       l.plan_item::VARCHAR AS plan_item, l.plan_product::INTEGER AS plan_product,
       l.plan_contract::INTEGER AS plan_contract, l.amount::DECIMAL(18,6) AS amount
FROM plan_links l
JOIN input_catalog k ON k.input_code = l.plan_input_code
WHERE k.description IS NOT NULL
