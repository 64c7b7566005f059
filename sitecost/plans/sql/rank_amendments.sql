-- Amendment lines numbered newest first within each contract and input code.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, contract_id, input_code ORDER BY amendment_no DESC NULLS LAST, item_no ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST, contract_value ASC NULLS LAST, amendment_value ASC NULLS LAST) AS rn FROM amendment_lines)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       amendment_no::INTEGER AS amendment_no, input_code::VARCHAR AS input_code, qty::DECIMAL(18,6) AS qty,
       unit_price::DECIMAL(18,8) AS unit_price, contract_value::DECIMAL(18,6) AS contract_value,
       amendment_value::DECIMAL(18,6) AS amendment_value, rn::INTEGER AS rn
FROM ranked
