-- Headers, lines and line value per company and measurement status (headerless lines in the NULL status).
WITH h AS (
  SELECT company_id, status, count(*) AS n_headers, 0 AS n_lines, NULL::DECIMAL(38,14) AS value
  FROM measurements GROUP BY company_id, status
), ln AS (
  SELECT l.company_id, m.status, 0 AS n_headers, count(*) AS n_lines,
         sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14) AS value
  FROM measurement_items l
  LEFT JOIN measurements m ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no
  GROUP BY l.company_id, m.status
), u AS (SELECT * FROM h UNION ALL SELECT * FROM ln)
SELECT company_id::INTEGER AS company_id, status::INTEGER AS status, sum(n_headers)::BIGINT AS n_headers,
       sum(n_lines)::BIGINT AS n_lines, round(coalesce(sum(value), 0), 2)::DECIMAL(38,2) AS value
FROM u
GROUP BY company_id, status
