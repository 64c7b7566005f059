-- Measurement lines recorded more than 30 whole days after their measurement.
WITH j AS (
  SELECT l.*, m.measured_at, (epoch_us(l.recorded_at) - epoch_us(m.measured_at)) // 86400000000 AS lag_days
  FROM measurement_items l
  JOIN measurements m ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       measurement_no::INTEGER AS measurement_no, input_code::VARCHAR AS input_code,
       measured_at::TIMESTAMP AS measured_at, recorded_at::TIMESTAMP AS recorded_at, lag_days::BIGINT AS lag_days
FROM j
WHERE lag_days > 30
