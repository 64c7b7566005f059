-- Rows in, distinct rows out and duplicates removed for the two line ledgers.
WITH c AS (
  SELECT 'measurement_items' AS table_name, (SELECT count(*) FROM measurement_items) AS rows_in,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM measurement_items)) AS rows_out
  UNION ALL
  SELECT 'progress_records', (SELECT count(*) FROM progress_records),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM progress_records))
)
SELECT table_name::VARCHAR AS table_name, rows_in::BIGINT AS rows_in, rows_out::BIGINT AS rows_out,
       (rows_in - rows_out)::BIGINT AS duplicates_removed
FROM c
