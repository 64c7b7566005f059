-- Approved measured lines, quantity and value per company and calendar month of the measurement.
SELECT l.company_id::INTEGER AS company_id, date_trunc('month', m.measured_at)::DATE AS month,
       count(*)::BIGINT AS n_lines, sum(l.qty)::DECIMAL(28,6) AS measured_qty,
       round(coalesce(sum(l.qty::DECIMAL(19,6) * l.unit_price), 0), 2)::DECIMAL(38,2) AS measured_value
FROM measurement_items l
JOIN measurements m ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no
WHERE m.status = 2
GROUP BY l.company_id, date_trunc('month', m.measured_at)::DATE
