-- Remaining quantity and value per billable item as the outside report computes them; overruns are negative.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, contract_id, input_code ORDER BY amendment_no DESC NULLS LAST, item_no ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST, contract_value ASC NULLS LAST, amendment_value ASC NULLS LAST) AS rn FROM amendment_lines), latest AS (SELECT * FROM ranked WHERE rn = 1),
e AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty) AS executed_qty
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), r AS (
  SELECT i.company_id, i.contract_id, i.item_no, i.input_code, i.unit_price,
         coalesce(ad.qty::DECIMAL(19,6) * ad.unit_price, i.qty::DECIMAL(19,6) * i.unit_price)::DECIMAL(37,14) AS adjusted_total,
         coalesce(e.executed_qty, 0)::DECIMAL(28,6) AS measured_qty
  FROM contract_items i
  LEFT JOIN latest ad ON ad.company_id = i.company_id AND ad.contract_id = i.contract_id
                     AND ad.input_code = i.input_code AND ad.item_no = i.item_no
  LEFT JOIN e ON e.company_id = i.company_id AND e.contract_id = i.contract_id AND e.item_no = i.item_no
             AND e.input_code = i.input_code
  WHERE i.qty <> 0 AND i.unit_price <> 0
), q AS (
  SELECT *, CASE WHEN b <> 0 THEN (sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))))::DECIMAL(38,0) * 0.000001 END::DECIMAL(18,6) AS adjusted_qty
  FROM (SELECT *, replace(adjusted_total::VARCHAR, '.', '')::HUGEINT AS a, replace(unit_price::VARCHAR, '.', '')::HUGEINT AS b FROM r)
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       input_code::VARCHAR AS input_code, adjusted_qty, measured_qty,
       (adjusted_qty - measured_qty)::DECIMAL(29,6) AS balance_qty,
       ((adjusted_qty - measured_qty)::DECIMAL(20,6) * unit_price)::DECIMAL(38,14) AS balance_value
FROM q
