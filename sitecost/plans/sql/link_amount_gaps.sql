-- Linked items whose link amounts do not add up to qty x unit price.
WITH per_item AS (
  SELECT company_id, contract_id, item_no, count(*) AS n_links, sum(amount) AS linked_amount
  FROM plan_links GROUP BY company_id, contract_id, item_no
), j AS (
  SELECT i.company_id, i.contract_id, i.item_no, p.n_links,
         (i.qty::DECIMAL(19,6) * i.unit_price)::DECIMAL(37,14) AS item_value,
         p.linked_amount::DECIMAL(28,6) AS linked_amount
  FROM contract_items i
  JOIN per_item p ON p.company_id = i.company_id AND p.contract_id = i.contract_id AND p.item_no = i.item_no
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       n_links::BIGINT AS n_links, item_value, linked_amount, (item_value - linked_amount)::DECIMAL(38,14) AS gap
FROM j
WHERE item_value IS NULL OR linked_amount IS NULL OR item_value <> linked_amount
