-- Running approved executed quantity per item through each approved measurement, with percent complete.
WITH p AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.measurement_no, sum(l.qty) AS period_qty
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.measurement_no
), c AS (
  SELECT *, sum(period_qty) OVER (PARTITION BY company_id, contract_id, item_no ORDER BY measurement_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_qty
  FROM p
)
SELECT c.company_id::INTEGER AS company_id, c.contract_id::BIGINT AS contract_id, c.item_no::INTEGER AS item_no,
       c.measurement_no::INTEGER AS measurement_no, c.period_qty::DECIMAL(28,6) AS period_qty,
       c.cumulative_qty::DECIMAL(28,6) AS cumulative_qty,
       CASE WHEN i.qty IS NOT NULL AND i.qty <> 0
            THEN 100.0::DOUBLE * c.cumulative_qty::DOUBLE / i.qty::DOUBLE END AS pct_complete
FROM c
LEFT JOIN contract_items i ON i.company_id = c.company_id AND i.contract_id = c.contract_id AND i.item_no = c.item_no
