-- Rows read, accepted (all key columns present) and rejected per ledger table.
WITH c AS (
  SELECT 'contracts' AS table_name, count(*) AS n,
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL) AS bad FROM contracts
  UNION ALL SELECT 'contract_items', count(*),
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL OR item_no IS NULL) FROM contract_items
  UNION ALL SELECT 'plan_links', count(*),
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL OR item_no IS NULL) FROM plan_links
  UNION ALL SELECT 'input_catalog', count(*), count(*) FILTER (WHERE input_code IS NULL) FROM input_catalog
  UNION ALL SELECT 'measurements', count(*),
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL OR measurement_no IS NULL) FROM measurements
  UNION ALL SELECT 'measurement_items', count(*),
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL OR measurement_no IS NULL OR item_no IS NULL)
         FROM measurement_items
  UNION ALL SELECT 'progress_records', count(*),
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL OR measurement_no IS NULL OR item_no IS NULL)
         FROM progress_records
  UNION ALL SELECT 'amendment_lines', count(*),
         count(*) FILTER (WHERE company_id IS NULL OR contract_id IS NULL OR amendment_no IS NULL OR item_no IS NULL)
         FROM amendment_lines
)
SELECT table_name::VARCHAR AS table_name, n::BIGINT AS rows_read, (n - bad)::BIGINT AS rows_accepted,
       bad::BIGINT AS rows_rejected
FROM c
