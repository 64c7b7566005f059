-- Each item with its input's latest amendment totals, when that line names the item.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, contract_id, input_code ORDER BY amendment_no DESC NULLS LAST, item_no ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST, contract_value ASC NULLS LAST, amendment_value ASC NULLS LAST) AS rn FROM amendment_lines), latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code,
       (a.contract_value::DECIMAL(19,6) + a.amendment_value)::DECIMAL(19,6) AS inside_amended_total,
       (a.qty::DECIMAL(19,6) * a.unit_price)::DECIMAL(37,14) AS outside_amended_total
FROM contract_items i
LEFT JOIN latest a
  ON a.company_id = i.company_id AND a.contract_id = i.contract_id AND a.input_code = i.input_code AND a.item_no = i.item_no
