-- The newest amendment line per contract and input code, with both totals.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, contract_id, input_code ORDER BY amendment_no DESC NULLS LAST, item_no ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST, contract_value ASC NULLS LAST, amendment_value ASC NULLS LAST) AS rn FROM amendment_lines)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, input_code::VARCHAR AS input_code,
       amendment_no::INTEGER AS amendment_no, item_no::INTEGER AS item_no,
       (contract_value::DECIMAL(19,6) + amendment_value)::DECIMAL(19,6) AS inside_total,
       (qty::DECIMAL(19,6) * unit_price)::DECIMAL(37,14) AS outside_total
FROM ranked
WHERE rn = 1
