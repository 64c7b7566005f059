-- Approved measured against approved executed quantity per item and input, where they differ.
WITH mq AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty) AS q
  FROM measurement_items l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2) GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), eq AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty) AS q
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2) GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), j AS (
  SELECT company_id, contract_id, item_no, input_code,
         coalesce(mq.q, 0)::DECIMAL(28,6) AS measured_qty, coalesce(eq.q, 0)::DECIMAL(28,6) AS executed_qty
  FROM mq FULL OUTER JOIN eq USING (company_id, contract_id, item_no, input_code)
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       input_code::VARCHAR AS input_code, measured_qty, executed_qty,
       (measured_qty - executed_qty)::DECIMAL(28,6) AS difference
FROM j
WHERE measured_qty <> executed_qty
