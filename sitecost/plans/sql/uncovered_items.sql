-- Billable items of company 44 that neither cost report shows for sites 60100 and O4120, with the reason.
WITH stats AS (
  SELECT l.company_id, l.contract_id, l.item_no, count(*) AS n_links, count(l.site_id) AS n_sited,
         count(*) FILTER (WHERE l.site_id IN ('60100', 'O4120')) AS n_in_scope,
         count(*) FILTER (WHERE l.site_id IN ('60100', 'O4120') AND l.amount <> 0 AND k.input_code IS NOT NULL) AS n_live
  FROM plan_links l
  LEFT JOIN input_catalog k ON k.input_code = l.plan_input_code AND k.description IS NOT NULL
  GROUP BY l.company_id, l.contract_id, l.item_no
), j AS (
  SELECT i.company_id, i.contract_id, i.item_no, i.input_code,
         (i.qty::DECIMAL(19,6) * i.unit_price)::DECIMAL(37,14) AS item_value,
         coalesce(s.n_links, 0) AS n_links, coalesce(s.n_sited, 0) AS n_sited,
         coalesce(s.n_in_scope, 0) AS n_in_scope, coalesce(s.n_live, 0) AS n_live,
         c.contract_id IS NOT NULL AS has_header, c.site_id AS contract_site_id
  FROM contract_items i
  LEFT JOIN stats s ON s.company_id = i.company_id AND s.contract_id = i.contract_id AND s.item_no = i.item_no
  LEFT JOIN contracts c ON c.company_id = i.company_id AND c.contract_id = i.contract_id
  WHERE i.company_id IN (44) AND i.qty <> 0 AND i.unit_price <> 0
), r AS (
  SELECT *,
         CASE WHEN n_live > 0 THEN NULL
              WHEN (n_links = 0 OR n_links > n_sited) AND NOT has_header THEN 'no_contract_header'
              WHEN (n_links = 0 OR n_links > n_sited)
                   AND coalesce(contract_site_id IN ('60100', 'O4120'), false) = false THEN 'contract_site_out_of_scope'
              WHEN (n_links = 0 OR n_links > n_sited) THEN NULL
              WHEN n_in_scope = 0 THEN 'links_out_of_scope'
              ELSE 'links_zero_or_uncatalogued'
         END AS reason
  FROM j
)
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id, item_no::INTEGER AS item_no,
       input_code::VARCHAR AS input_code, item_value, n_links::BIGINT AS n_links, reason::VARCHAR AS reason
FROM r
WHERE reason IS NOT NULL
