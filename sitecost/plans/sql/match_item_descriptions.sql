-- The catalog row most similar to each item with an unknown code, by comparing all pairs.
WITH item_words AS (
  SELECT company_id, contract_id, item_no, input_code,
         list_distinct(regexp_extract_all(lower(strip_accents(description)), '[\p{L}\p{Nd}]+')) AS words
  FROM contract_items i
  WHERE NOT EXISTS (SELECT 1 FROM input_catalog k WHERE upper(trim(k.input_code)) = upper(trim(i.input_code)))
), catalog_words AS (
  SELECT input_code, list_distinct(regexp_extract_all(lower(strip_accents(description)), '[\p{L}\p{Nd}]+')) AS words
  FROM input_catalog
), descriptions AS (
  SELECT DISTINCT words FROM item_words WHERE len(words) > 0
), pairs AS (
  SELECT d.words, k.input_code, len(list_intersect(d.words, k.words)) AS n_both, len(d.words) + len(k.words) AS n_all
  FROM descriptions d JOIN catalog_words k ON len(k.words) > 0
), similar_pairs AS (
  SELECT words, input_code, n_both::DOUBLE / (n_all - n_both) AS similarity FROM pairs
  WHERE n_both::DOUBLE / (n_all - n_both) >= 0.6
), best AS (
  SELECT words, min(input_code) AS code, any_value(similarity) AS similarity, count(*) AS n
  FROM (SELECT *, max(similarity) OVER (PARTITION BY words) AS highest FROM similar_pairs)
  WHERE similarity = highest GROUP BY words
)
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, b.code::VARCHAR AS catalog_code, b.similarity::DOUBLE AS similarity,
       coalesce(b.n, 0)::BIGINT AS n_equal
FROM item_words i LEFT JOIN best b ON b.words = i.words
