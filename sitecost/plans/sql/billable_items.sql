-- Items of company 44 whose quantity and unit price are both non-NULL and non-zero.
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       input_code::VARCHAR AS input_code, description::VARCHAR AS description, cap_code::VARCHAR AS cap_code,
       category::VARCHAR AS category, qty::DECIMAL(18,6) AS qty, unit_price::DECIMAL(18,8) AS unit_price
FROM contract_items
WHERE company_id IN (44) AND qty <> 0 AND unit_price <> 0
