-- Measurement and progress lines whose measurement header does not exist.
SELECT l.company_id::INTEGER AS company_id, l.contract_id::BIGINT AS contract_id, l.item_no::INTEGER AS item_no,
       'measurement_items' AS source, l.measurement_no::INTEGER AS measurement_no, l.input_code::VARCHAR AS input_code,
       l.qty::DECIMAL(18,6) AS qty
FROM measurement_items l
WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id
                  AND m.measurement_no = l.measurement_no)
UNION ALL
SELECT l.company_id::INTEGER, l.contract_id::BIGINT, l.item_no::INTEGER, 'progress_records', l.measurement_no::INTEGER,
       l.input_code::VARCHAR, l.qty::DECIMAL(18,6)
FROM progress_records l
WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id
                  AND m.measurement_no = l.measurement_no)
