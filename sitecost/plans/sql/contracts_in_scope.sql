-- Contract headers of company 44 at sites 60100 and O4120 (letter O).
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, site_id::VARCHAR AS site_id,
       subject::VARCHAR AS subject, stage::INTEGER AS stage, status::INTEGER AS status,
       situation::INTEGER AS situation, notes::VARCHAR AS notes
FROM contracts
WHERE company_id IN (44) AND site_id IN ('60100', 'O4120')
