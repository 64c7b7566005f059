-- Amendment activity per contract item.
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       count(DISTINCT amendment_no)::BIGINT AS n_amendments, min(amendment_no)::INTEGER AS first_amendment_no,
       max(amendment_no)::INTEGER AS last_amendment_no, sum(amendment_value)::DECIMAL(28,6) AS total_amendment_value,
       max(signed_at)::TIMESTAMP AS last_signed_at
FROM amendment_lines
GROUP BY company_id, contract_id, item_no
