-- The ten input codes with the highest approved measured value in each company.
WITH v AS (
  SELECT l.company_id, l.input_code, coalesce(sum(l.qty::DECIMAL(19,6) * l.unit_price), 0)::DECIMAL(38,14) AS value
  FROM measurement_items l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.input_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY value DESC, input_code ASC) AS rnk FROM v
)
SELECT company_id::INTEGER AS company_id, rnk::INTEGER AS rank, input_code::VARCHAR AS input_code,
       round(value, 2)::DECIMAL(38,2) AS measured_value
FROM ranked
WHERE rnk <= 10
