-- Link amounts rolled up every whole-level prefix of the dot-separated plan item code.
WITH lv AS (
  SELECT company_id, site_id, amount, string_split(plan_item, '.') AS parts FROM plan_links
), ex AS (
  SELECT company_id, site_id, amount, parts, unnest(range(1, len(parts) + 1)) AS level FROM lv
)
SELECT company_id::INTEGER AS company_id, site_id::VARCHAR AS site_id, level::INTEGER AS level,
       array_to_string(list_slice(parts, 1, level), '.')::VARCHAR AS plan_prefix,
       count(*)::BIGINT AS n_links, sum(amount)::DECIMAL(28,6) AS amount
FROM ex
GROUP BY company_id, site_id, level, array_to_string(list_slice(parts, 1, level), '.')
