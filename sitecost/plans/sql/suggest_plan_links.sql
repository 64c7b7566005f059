-- The plan input that a company's other items with the same input code are linked to most often.
WITH usable AS (
  SELECT DISTINCT l.company_id, l.contract_id, l.item_no, l.plan_input_code
  FROM plan_links l JOIN input_catalog k ON k.input_code = l.plan_input_code AND k.description IS NOT NULL
), votes AS (
  SELECT i.company_id, i.input_code, u.plan_input_code, count(*) AS n
  FROM contract_items i JOIN usable u USING (company_id, contract_id, item_no) GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, input_code ORDER BY n DESC, plan_input_code) AS rn FROM votes
), precedents AS (
  SELECT i.company_id, i.input_code, count(*) AS n
  FROM contract_items i SEMI JOIN usable u USING (company_id, contract_id, item_no) GROUP BY ALL
)
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, b.plan_input_code::VARCHAR AS plan_input_code,
       coalesce(b.n, 0)::BIGINT AS n_votes, (b.n::DOUBLE / p.n)::DOUBLE AS vote_share
FROM contract_items i
LEFT JOIN best b ON b.company_id = i.company_id AND b.input_code = i.input_code AND b.rn = 1
LEFT JOIN precedents p ON p.company_id = i.company_id AND p.input_code = i.input_code
WHERE i.qty <> 0 AND i.unit_price <> 0
  AND NOT EXISTS (SELECT 1 FROM plan_links l WHERE l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no)
