-- Measurement headers with status 2.
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, measurement_no::INTEGER AS measurement_no,
       status::INTEGER AS status, measured_at::TIMESTAMP AS measured_at
FROM measurements
WHERE status = 2
