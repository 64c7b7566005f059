-- Measurement numbers without a header, paired with headers without lines: all pairs of a contract
-- are walked from the closest on, and one holds if neither side is taken yet.
WITH RECURSIVE strays AS (
  SELECT company_id, contract_id, measurement_no, count(*) AS n_lines, min(recorded_at) AS recorded_at
  FROM measurement_items i
  WHERE NOT EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = i.company_id
                    AND m.contract_id = i.contract_id AND m.measurement_no = i.measurement_no)
  GROUP BY ALL
), headers AS (
  SELECT company_id, contract_id, measurement_no, status, measured_at FROM measurements m
  WHERE NOT EXISTS (SELECT 1 FROM measurement_items i WHERE m.company_id = i.company_id
                    AND m.contract_id = i.contract_id AND m.measurement_no = i.measurement_no)
), pairs AS (
  SELECT s.company_id, s.contract_id, s.measurement_no AS stray, h.measurement_no AS header,
         row_number() OVER (PARTITION BY s.company_id, s.contract_id
                            ORDER BY abs(epoch_us(s.recorded_at) - epoch_us(h.measured_at)), s.measurement_no, h.measurement_no) AS place
  FROM strays s JOIN headers h ON s.company_id = h.company_id AND s.contract_id = h.contract_id
), walk AS (
  SELECT DISTINCT company_id, contract_id, 0::BIGINT AS place, []::INTEGER[] AS strays, []::INTEGER[] AS headers FROM pairs
  UNION ALL
  SELECT w.company_id, w.contract_id, p.place,
         CASE WHEN list_contains(w.strays, p.stray) OR list_contains(w.headers, p.header) THEN w.strays ELSE list_append(w.strays, p.stray) END,
         CASE WHEN list_contains(w.strays, p.stray) OR list_contains(w.headers, p.header) THEN w.headers ELSE list_append(w.headers, p.header) END
  FROM walk w JOIN pairs p ON p.company_id = w.company_id AND p.contract_id = w.contract_id AND p.place = w.place + 1
), held AS (
  SELECT company_id, contract_id, unnest(arg_max(strays, place)) AS stray, unnest(arg_max(headers, place)) AS header
  FROM walk GROUP BY company_id, contract_id
)
SELECT s.company_id::INTEGER AS company_id, s.contract_id::BIGINT AS contract_id, s.measurement_no::INTEGER AS measurement_no,
       s.n_lines::BIGINT AS n_lines, p.header::INTEGER AS header_measurement_no, h.status::INTEGER AS header_status
FROM strays s
LEFT JOIN held p ON p.company_id = s.company_id AND p.contract_id = s.contract_id AND p.stray = s.measurement_no
LEFT JOIN headers h ON h.company_id = p.company_id AND h.contract_id = p.contract_id AND h.measurement_no = p.header
