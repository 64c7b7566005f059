-- Approved measurement lines priced other than their item on the day of the measurement.
WITH ln AS (
  SELECT row_number() OVER () AS id, l.*, m.measured_at, i.unit_price AS contract_price
  FROM measurement_items l
  JOIN measurements m ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2
  JOIN contract_items i ON i.company_id = l.company_id AND i.contract_id = l.contract_id AND i.item_no = l.item_no
), amended AS (
  SELECT ln.id, a.unit_price, row_number() OVER (PARTITION BY ln.id ORDER BY a.amendment_no DESC, a.unit_price) AS rn
  FROM ln
  JOIN amendment_lines a ON a.company_id = ln.company_id AND a.contract_id = ln.contract_id AND a.item_no = ln.item_no
  WHERE a.signed_at <= ln.measured_at AND a.unit_price IS NOT NULL
), priced AS (
  SELECT ln.*, coalesce(a.unit_price, ln.contract_price) AS price_in_force
  FROM ln LEFT JOIN amended a ON a.id = ln.id AND a.rn = 1
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, measurement_no::INTEGER AS measurement_no,
       item_no::INTEGER AS item_no, input_code::VARCHAR AS input_code, measured_at::TIMESTAMP AS measured_at,
       qty::DECIMAL(18,6) AS qty, unit_price::DECIMAL(18,8) AS unit_price, price_in_force::DECIMAL(18,8) AS price_in_force,
       (qty::DECIMAL(19,6) * (unit_price - price_in_force)::DECIMAL(19,8))::DECIMAL(38,14) AS gap_value
FROM priced WHERE unit_price <> price_in_force
