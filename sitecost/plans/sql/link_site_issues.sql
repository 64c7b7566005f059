-- Links without a contract header, without a site, or at another site than their contract's.
WITH j AS (
  SELECT l.*, c.site_id AS contract_site_id,
         CASE WHEN c.contract_id IS NULL THEN 'no_header'
              WHEN l.site_id IS NULL THEN 'null_site'
              WHEN l.site_id IS DISTINCT FROM c.site_id THEN 'other_site' END AS issue
  FROM plan_links l
  LEFT JOIN contracts c ON c.company_id = l.company_id AND c.contract_id = l.contract_id
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       site_id::VARCHAR AS site_id, contract_site_id::VARCHAR AS contract_site_id,
       plan_input_code::VARCHAR AS plan_input_code, issue::VARCHAR AS issue
FROM j
WHERE issue IS NOT NULL
