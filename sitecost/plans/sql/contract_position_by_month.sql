-- Each contract's contracted, measured and remaining value at the end of every month with a measurement or amendment.
WITH approved AS (
  SELECT company_id, contract_id, measurement_no, date_trunc('month', measured_at)::DATE AS month FROM measurements WHERE status = 2
), active AS (
  SELECT company_id, contract_id, month FROM approved
  UNION SELECT company_id, contract_id, date_trunc('month', signed_at)::DATE FROM amendment_lines
), scope AS (
  SELECT a.* FROM active a JOIN contracts c ON c.company_id = a.company_id AND c.contract_id = a.contract_id
), amended AS (
  SELECT s.company_id, s.contract_id, s.month, a.item_no, a.contract_value + a.amendment_value AS total,
         row_number() OVER (PARTITION BY s.company_id, s.contract_id, s.month, a.item_no ORDER BY a.amendment_no DESC, a.contract_value + a.amendment_value) AS rn
  FROM scope s JOIN amendment_lines a ON a.company_id = s.company_id AND a.contract_id = s.contract_id
  WHERE date_trunc('month', a.signed_at)::DATE <= s.month AND a.contract_value + a.amendment_value IS NOT NULL
), contracted AS (
  SELECT s.company_id, s.contract_id, s.month,
         sum(coalesce(a.total::DECIMAL(37,14), (i.qty::DECIMAL(19,6) * i.unit_price)::DECIMAL(37,14))) AS v
  FROM scope s
  JOIN contract_items i ON i.company_id = s.company_id AND i.contract_id = s.contract_id
  LEFT JOIN amended a ON a.company_id = s.company_id AND a.contract_id = s.contract_id AND a.month = s.month AND a.item_no = i.item_no AND a.rn = 1
  GROUP BY ALL
), measured AS (
  SELECT s.company_id, s.contract_id, s.month, sum((l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(37,14)) AS v
  FROM scope s
  JOIN approved m ON m.company_id = s.company_id AND m.contract_id = s.contract_id AND m.month <= s.month
  JOIN measurement_items l ON l.company_id = m.company_id AND l.contract_id = m.contract_id AND l.measurement_no = m.measurement_no
  GROUP BY ALL
)
SELECT s.company_id::INTEGER AS company_id, s.contract_id::BIGINT AS contract_id, s.month,
       round(coalesce(c.v, 0), 2)::DECIMAL(38,2) AS contracted_value,
       round(coalesce(m.v, 0), 2)::DECIMAL(38,2) AS measured_value,
       round(coalesce(c.v, 0) - coalesce(m.v, 0), 2)::DECIMAL(38,2) AS remaining_value
FROM scope s
LEFT JOIN contracted c USING (company_id, contract_id, month)
LEFT JOIN measured m USING (company_id, contract_id, month)
