-- Working periods of each contract: measurements with progress, at most 45 days apart.
WITH work AS (
  SELECT company_id, contract_id, measurement_no, measured_at FROM measurements m
  WHERE EXISTS (SELECT 1 FROM progress_records p WHERE p.company_id = m.company_id
                AND p.contract_id = m.contract_id AND p.measurement_no = m.measurement_no AND p.qty > 0)
), steps AS (
  SELECT *, epoch_us(measured_at) - epoch_us(lag(measured_at) OVER (PARTITION BY company_id, contract_id ORDER BY measured_at))
            > 45 * 86400000000 AS apart
  FROM work
), periods AS (
  SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END)
            OVER (PARTITION BY company_id, contract_id ORDER BY measured_at RANGE UNBOUNDED PRECEDING) AS period
  FROM steps
), spans AS (
  SELECT company_id, contract_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n
  FROM periods GROUP BY company_id, contract_id, period
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, started_at::TIMESTAMP AS started_at,
       ended_at::TIMESTAMP AS ended_at, n::BIGINT AS n_measurements,
       ((epoch_us(lead(started_at) OVER (PARTITION BY company_id, contract_id ORDER BY started_at)) - epoch_us(ended_at))
        // 86400000000)::INTEGER AS idle_days
FROM spans
