-- Measurement lines occurring more than once as exact copies (NULL equal to NULL), with their count.
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       measurement_no::INTEGER AS measurement_no, input_code::VARCHAR AS input_code, qty::DECIMAL(18,6) AS qty,
       unit_price::DECIMAL(18,8) AS unit_price, recorded_at::TIMESTAMP AS recorded_at, count(*)::BIGINT AS copies
FROM measurement_items
GROUP BY company_id, contract_id, measurement_no, item_no, input_code, qty, unit_price, recorded_at
HAVING count(*) > 1
