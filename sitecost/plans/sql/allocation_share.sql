-- Share of each billable item attributed to each of its non-zero links, over all companies and sites.
-- Figures are computed on unscaled integers and rounded once, half away from zero.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, contract_id, input_code ORDER BY amendment_no DESC NULLS LAST, item_no ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST, contract_value ASC NULLS LAST, amendment_value ASC NULLS LAST) AS rn FROM amendment_lines), latest AS (SELECT * FROM ranked WHERE rn = 1),
avg_sums AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code,
         replace((sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14))::VARCHAR, '.', '')::HUGEINT AS n,
         replace((sum(l.qty)::DECIMAL(38,6))::VARCHAR, '.', '')::HUGEINT AS d
  FROM measurement_items l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), avg AS (
  SELECT company_id, contract_id, item_no, input_code,
         CASE WHEN d <> 0 THEN (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.00000001 END::DECIMAL(18,8) AS avg_price
  FROM avg_sums
), exe AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty)::DECIMAL(28,6) AS executed_qty
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), cnt AS (
  SELECT company_id, contract_id, item_no, site_id, count(DISTINCT plan_input_code) AS n_plan
  FROM plan_links GROUP BY company_id, contract_id, item_no, site_id
), b AS (
  SELECT i.company_id, l.site_id, i.contract_id, c.subject, i.item_no, i.input_code, i.description AS input_description,
         l.plan_input_code, k.description AS plan_input_description, i.cap_code, l.plan_product, l.plan_contract,
         i.category, l.plan_item, l.plan_service, ti.input_type, c.stage, c.status, c.situation, c.notes,
         cn.n_plan, i.qty, a.avg_price AS avg, e.executed_qty AS exec,
         coalesce(a.avg_price, i.unit_price)::DECIMAL(18,8) AS p,
         CASE WHEN c.status = 2 AND ad.contract_value IS NOT NULL AND ad.amendment_value IS NOT NULL
              THEN ad.contract_value::DECIMAL(19,6) + ad.amendment_value ELSE l.amount END::DECIMAL(19,6) AS t,
         replace(CAST(l.amount::DECIMAL(19,6) AS VARCHAR), '.', '')::HUGEINT AS amount_u, replace(CAST(i.unit_price::DECIMAL(18,8) AS VARCHAR), '.', '')::HUGEINT AS price_u,
         replace(CAST(i.qty::DECIMAL(18,6) AS VARCHAR), '.', '')::HUGEINT AS qty_u, replace(CAST(a.avg_price AS VARCHAR), '.', '')::HUGEINT AS avg_u,
         replace(CAST(e.executed_qty AS VARCHAR), '.', '')::HUGEINT AS exec_u
  FROM contract_items i
  JOIN plan_links l ON l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
  LEFT JOIN input_catalog k ON k.input_code = l.plan_input_code AND k.description IS NOT NULL
  LEFT JOIN input_catalog ti ON ti.input_code = i.input_code
  LEFT JOIN cnt cn ON cn.company_id = i.company_id AND cn.contract_id = i.contract_id AND cn.item_no = i.item_no
                  AND cn.site_id = l.site_id
  LEFT JOIN contracts c ON c.company_id = i.company_id AND c.contract_id = i.contract_id AND c.site_id = l.site_id
  LEFT JOIN latest ad ON ad.company_id = i.company_id AND ad.contract_id = i.contract_id
                     AND ad.input_code = i.input_code AND ad.item_no = i.item_no
  LEFT JOIN avg a ON a.company_id = i.company_id AND a.contract_id = i.contract_id AND a.item_no = i.item_no
                 AND a.input_code = i.input_code
  LEFT JOIN exe e ON e.company_id = i.company_id AND e.contract_id = i.contract_id AND e.item_no = i.item_no
                 AND e.input_code = i.input_code
  WHERE i.qty <> 0 AND i.unit_price <> 0 AND l.amount <> 0
), u1 AS (
  SELECT *, replace(CAST(t AS VARCHAR), '.', '')::HUGEINT AS t_u, replace(CAST(p AS VARCHAR), '.', '')::HUGEINT AS p_u FROM b
), u2 AS (
  SELECT *,
         CASE WHEN avg_u <> 0 THEN sign(t_u) * sign(avg_u) * ((2 * abs(t_u * 100000000) + abs(avg_u)) // (2 * abs(avg_u))) END AS at_measured_u,
         CASE WHEN price_u <> 0 THEN sign(t_u) * sign(price_u) * ((2 * abs(t_u * 100000000) + abs(price_u)) // (2 * abs(price_u))) END AS at_contract_u,
         CASE WHEN avg IS NOT NULL THEN
                CASE WHEN avg_u <> 0 THEN sign(amount_u) * sign(avg_u) * ((2 * abs(amount_u * 100000000) + abs(avg_u)) // (2 * abs(avg_u))) END
         END AS amount_at_measured_u,
         CASE WHEN n_plan = 1 THEN 1000000::HUGEINT
              WHEN p_u * qty_u <> 0 THEN sign(t_u) * sign(p_u * qty_u) * ((2 * abs(t_u * 100000000000000) + abs(p_u * qty_u)) // (2 * abs(p_u * qty_u)))
         END AS s_u
  FROM u1
), u3 AS (
  SELECT *,
         CASE WHEN avg IS NOT NULL THEN amount_at_measured_u ELSE at_contract_u END AS adj_qty_u,
         coalesce(at_measured_u, at_contract_u) AS base_u,
         CASE WHEN avg IS NOT NULL THEN at_measured_u ELSE at_contract_u END AS div_u,
         CASE WHEN exec IS NULL THEN 0::HUGEINT ELSE exec_u * s_u END AS e_u
  FROM u2
), u4 AS (
  SELECT *,
         p_u * e_u AS pe_u,
         base_u * 1000000 - e_u AS rem_u,
         CASE WHEN p_u * e_u IS NOT NULL THEN
           sign(t_u * 100000000000000 - p_u * e_u) * ((2 * abs(t_u * 100000000000000 - p_u * e_u) + 1000000000000000000) // 2000000000000000000)
         END AS v_u
  FROM u3
)
SELECT b.company_id::INTEGER AS company_id, b.contract_id::BIGINT AS contract_id, b.item_no::INTEGER AS item_no, b.input_code::VARCHAR AS input_code, b.site_id::VARCHAR AS site_id, b.plan_input_code::VARCHAR AS plan_input_code,
       b.n_plan::BIGINT AS n_plan_inputs,
       b.qty::DECIMAL(18,6) AS qty,
       b.t AS adjusted_total,
       b.p AS effective_price,
       (b.s_u::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS share
FROM u4 b
