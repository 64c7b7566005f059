-- Each item's price: its approved measured average when there is one, else its contract price.
WITH sums AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code,
         replace((sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14))::VARCHAR, '.', '')::HUGEINT AS n,
         replace((sum(l.qty)::DECIMAL(38,6))::VARCHAR, '.', '')::HUGEINT AS d
  FROM measurement_items l
  WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), avg AS (
  SELECT company_id, contract_id, item_no, input_code,
         CASE WHEN d <> 0 THEN
           (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.00000001
         END::DECIMAL(18,8) AS avg_price
  FROM sums
)
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, i.unit_price::DECIMAL(18,8) AS unit_price,
       coalesce(a.avg_price, i.unit_price)::DECIMAL(18,8) AS effective_price,
       CASE WHEN a.avg_price IS NOT NULL THEN 'measured' ELSE 'contract' END AS price_source
FROM contract_items i
LEFT JOIN avg a
  ON a.company_id = i.company_id AND a.contract_id = i.contract_id AND a.item_no = i.item_no AND a.input_code = i.input_code
