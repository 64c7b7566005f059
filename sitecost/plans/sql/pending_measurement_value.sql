-- Line count and measured value of every measurement header whose status is not 2 (NULL included).
WITH ln AS (
  SELECT company_id, contract_id, measurement_no, count(*) AS n_lines,
         sum(qty::DECIMAL(19,6) * unit_price)::DECIMAL(38,14) AS value
  FROM measurement_items
  GROUP BY company_id, contract_id, measurement_no
)
SELECT m.company_id::INTEGER AS company_id, m.contract_id::BIGINT AS contract_id,
       m.measurement_no::INTEGER AS measurement_no, m.status::INTEGER AS status,
       m.measured_at::TIMESTAMP AS measured_at, coalesce(ln.n_lines, 0)::BIGINT AS n_lines,
       round(coalesce(ln.value, 0), 2)::DECIMAL(38,2) AS measured_value
FROM measurements m
LEFT JOIN ln ON ln.company_id = m.company_id AND ln.contract_id = m.contract_id AND ln.measurement_no = m.measurement_no
WHERE m.status IS DISTINCT FROM 2
