-- Approved measured average price against contracted average price per input code (both exact to 8 places).
WITH ms AS (
  SELECT l.input_code,
         replace((sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14))::VARCHAR, '.', '')::HUGEINT AS n,
         replace((sum(l.qty)::DECIMAL(38,6))::VARCHAR, '.', '')::HUGEINT AS d
  FROM measurement_items l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.input_code
), cs AS (
  SELECT input_code,
         replace((sum(qty::DECIMAL(19,6) * unit_price)::DECIMAL(38,14))::VARCHAR, '.', '')::HUGEINT AS n,
         replace((sum(qty)::DECIMAL(38,6))::VARCHAR, '.', '')::HUGEINT AS d
  FROM contract_items WHERE qty <> 0 AND unit_price <> 0
  GROUP BY input_code
), avgs AS (
  SELECT ms.input_code,
         CASE WHEN ms.d <> 0 THEN (sign(ms.n) * sign(ms.d) * ((2 * abs(ms.n) + abs(ms.d)) // (2 * abs(ms.d))))::DECIMAL(38,0) * 0.00000001 END::DECIMAL(18,8) AS measured_avg,
         CASE WHEN cs.d <> 0 THEN (sign(cs.n) * sign(cs.d) * ((2 * abs(cs.n) + abs(cs.d)) // (2 * abs(cs.d))))::DECIMAL(38,0) * 0.00000001 END::DECIMAL(18,8) AS contract_avg
  FROM ms JOIN cs ON cs.input_code = ms.input_code
)
SELECT input_code::VARCHAR AS input_code, measured_avg, contract_avg,
       (measured_avg::DOUBLE / nullif(contract_avg, 0)::DOUBLE) AS ratio
FROM avgs
