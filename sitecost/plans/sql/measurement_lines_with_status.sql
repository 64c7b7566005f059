-- Each measurement line with its header's status; headerless lines keep a NULL status.
SELECT l.company_id::INTEGER AS company_id, l.contract_id::BIGINT AS contract_id, l.item_no::INTEGER AS item_no,
       l.measurement_no::INTEGER AS measurement_no, l.input_code::VARCHAR AS input_code,
       l.qty::DECIMAL(18,6) AS qty, l.unit_price::DECIMAL(18,8) AS unit_price, m.status::INTEGER AS status
FROM measurement_items l
LEFT JOIN measurements m
  ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no
