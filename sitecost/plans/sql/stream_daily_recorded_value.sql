-- Final state of the streamed line count and value per company and day of recording.
SELECT company_id::INTEGER AS company_id, recorded_at::DATE AS day, count(*)::BIGINT AS n_lines,
       round(coalesce(sum(qty::DECIMAL(19,6) * unit_price), 0), 2)::DECIMAL(38,2) AS measured_value
FROM measurement_items
GROUP BY company_id, recorded_at::DATE
