-- Each link with its contract header, found only when the header's site is the link's.
SELECT l.company_id::INTEGER AS company_id, l.contract_id::BIGINT AS contract_id, l.item_no::INTEGER AS item_no,
       l.site_id::VARCHAR AS site_id, l.plan_input_code::VARCHAR AS plan_input_code, l.amount::DECIMAL(18,6) AS amount,
       c.subject::VARCHAR AS subject, c.status::INTEGER AS status, c.site_id::VARCHAR AS contract_site_id,
       (c.contract_id IS NOT NULL) AS header_found
FROM plan_links l
LEFT JOIN contracts c ON c.company_id = l.company_id AND c.contract_id = l.contract_id AND c.site_id = l.site_id
