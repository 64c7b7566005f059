-- Every distinct measurement line value once (NULL equal to NULL).
SELECT DISTINCT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       measurement_no::INTEGER AS measurement_no, input_code::VARCHAR AS input_code, qty::DECIMAL(18,6) AS qty,
       unit_price::DECIMAL(18,8) AS unit_price, recorded_at::TIMESTAMP AS recorded_at
FROM measurement_items
