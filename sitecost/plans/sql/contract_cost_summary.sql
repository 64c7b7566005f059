-- Contracted, approved measured and remaining value per contract header, to cents.
WITH per_contract AS (
  SELECT c.company_id, c.contract_id, c.site_id, coalesce(it.n_items, 0) AS n_items,
         coalesce(it.v, 0::DECIMAL(38,14)) AS contracted, coalesce(ml.v, 0::DECIMAL(38,14)) AS measured
  FROM contracts c
  LEFT JOIN (SELECT company_id, contract_id, count(*) AS n_items, sum(qty::DECIMAL(19,6) * unit_price)::DECIMAL(38,14) AS v
             FROM contract_items GROUP BY company_id, contract_id) it
    ON it.company_id = c.company_id AND it.contract_id = c.contract_id
  LEFT JOIN (SELECT l.company_id, l.contract_id, sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14) AS v
             FROM measurement_items l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2) GROUP BY l.company_id, l.contract_id) ml
    ON ml.company_id = c.company_id AND ml.contract_id = c.contract_id
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, site_id::VARCHAR AS site_id,
       n_items::BIGINT AS n_items, round(contracted, 2)::DECIMAL(38,2) AS contracted_value,
       round(measured, 2)::DECIMAL(38,2) AS measured_value, round(contracted - measured, 2)::DECIMAL(38,2) AS remaining_value
FROM per_contract
