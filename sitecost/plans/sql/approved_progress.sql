-- Progress records whose measurement header has status 2, duplicates kept.
SELECT l.company_id::INTEGER AS company_id, l.contract_id::BIGINT AS contract_id, l.item_no::INTEGER AS item_no,
       l.measurement_no::INTEGER AS measurement_no, l.input_code::VARCHAR AS input_code,
       l.qty::DECIMAL(18,6) AS qty, l.recorded_at::TIMESTAMP AS recorded_at
FROM progress_records l
WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
