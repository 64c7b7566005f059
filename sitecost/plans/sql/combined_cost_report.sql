-- Inside and outside cost reports of company 44 at sites 60100 and O4120 in one table, with types wide
-- enough for both. Each part repeats the corresponding report's statement.
SELECT company_id, site_id, contract_id, subject, item_no, input_code, input_description, plan_input_code, plan_input_description, cap_code, plan_product, plan_contract, category, plan_item, plan_service, input_type_label, effective_price, adjusted_qty, adjusted_total::DECIMAL(37,14) AS adjusted_total, share, measured_qty::DECIMAL(34,12) AS measured_qty, measured_value, balance_qty::DECIMAL(35,12) AS balance_qty, balance_value::DECIMAL(38,14) AS balance_value, stage_label, status_label, situation_label, notes, link_kind, contract_site_id
FROM (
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
         i.category, l.plan_item, l.plan_service, ti.input_type, c.stage, c.status, c.situation, c.notes, c.site_id AS contract_site_id,
         cn.n_plan, a.avg_price AS avg, e.executed_qty AS exec,
         coalesce(a.avg_price, i.unit_price)::DECIMAL(18,8) AS p,
         CASE WHEN c.status = 2 AND ad.contract_value IS NOT NULL AND ad.amendment_value IS NOT NULL
              THEN ad.contract_value::DECIMAL(19,6) + ad.amendment_value ELSE l.amount END::DECIMAL(19,6) AS t,
         replace(CAST(l.amount::DECIMAL(19,6) AS VARCHAR), '.', '')::HUGEINT AS amount_u, replace(CAST(i.unit_price::DECIMAL(18,8) AS VARCHAR), '.', '')::HUGEINT AS price_u,
         replace(CAST(i.qty::DECIMAL(18,6) AS VARCHAR), '.', '')::HUGEINT AS qty_u, replace(CAST(a.avg_price AS VARCHAR), '.', '')::HUGEINT AS avg_u,
         replace(CAST(e.executed_qty AS VARCHAR), '.', '')::HUGEINT AS exec_u
  FROM contract_items i
  JOIN plan_links l ON l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
  JOIN input_catalog k ON k.input_code = l.plan_input_code AND k.description IS NOT NULL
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
  WHERE i.company_id IN (44) AND i.qty <> 0 AND i.unit_price <> 0 AND l.amount <> 0
    AND l.site_id IN ('60100', 'O4120')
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
SELECT b.company_id::INTEGER AS company_id, b.site_id::VARCHAR AS site_id, b.contract_id::BIGINT AS contract_id,
       b.subject::VARCHAR AS subject, b.item_no::INTEGER AS item_no, b.input_code::VARCHAR AS input_code,
       b.input_description::VARCHAR AS input_description, b.plan_input_code::VARCHAR AS plan_input_code,
       b.plan_input_description::VARCHAR AS plan_input_description, b.cap_code::VARCHAR AS cap_code,
       b.plan_product::INTEGER AS plan_product, b.plan_contract::INTEGER AS plan_contract, b.category::VARCHAR AS category,
       b.plan_item::VARCHAR AS plan_item, b.plan_service::VARCHAR AS plan_service,
       CASE b.input_type WHEN 1 THEN '1 - MÃO-DE-OBRA' WHEN 2 THEN '2 - EQUIPAMENTOS' WHEN 3 THEN '3 - MATERIAIS'
         WHEN 4 THEN '4 - SERVIÇOS' WHEN 5 THEN '5 - TRANSPORTE' ELSE '0' END AS input_type_label,
       b.p AS effective_price,
       (b.adj_qty_u::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS adjusted_qty,
       b.t AS adjusted_total,
       (b.s_u::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS share,
       (b.e_u::DECIMAL(38,0) * 0.000000000001)::DECIMAL(26,12) AS measured_qty,
       ((sign(b.pe_u) * ((2 * abs(b.pe_u) + 1000000000000000000) // 2000000000000000000))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS measured_value,
       (CASE WHEN b.div_u = 0 THEN 0::HUGEINT
             WHEN b.div_u > 0 AND b.rem_u < b.div_u * 100 THEN 0::HUGEINT
             WHEN b.div_u < 0 AND b.rem_u > b.div_u * 100 THEN 0::HUGEINT
             ELSE b.rem_u END::DECIMAL(38,0) * 0.000000000001)::DECIMAL(27,12) AS balance_qty,
       (CASE WHEN b.t_u = 0 THEN 0::HUGEINT
             WHEN b.t_u > 0 AND b.v_u * 1000000000 < b.t_u THEN 0::HUGEINT
             WHEN b.t_u < 0 AND b.v_u * 1000000000 > b.t_u THEN 0::HUGEINT
             ELSE b.v_u END::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS balance_value,
       CASE b.stage WHEN 1 THEN '01 - Em Andamento' WHEN 2 THEN '02 - Concluído' WHEN 3 THEN '03 - Em Elaboração'
                  WHEN 4 THEN '04 - Em Análise' ELSE '' END AS stage_label,
       CASE b.status WHEN 0 THEN '0 - Não Aprovado' WHEN 1 THEN '1 - Aprovado' WHEN 2 THEN '2 - Em Aditivo' END AS status_label,
       CASE b.situation WHEN 0 THEN '0 - Andamento' WHEN 1 THEN '1 - Paralisado' WHEN 2 THEN '2 - Cancelado'
                      WHEN 3 THEN '3 - Concluído' WHEN 4 THEN '4 - Em Encerramento' ELSE '' END AS situation_label,
       b.notes::VARCHAR AS notes,
       'Vinculado por Dentro' AS link_kind, b.contract_site_id::VARCHAR AS contract_site_id
FROM u4 b
) AS inside_part
UNION ALL
SELECT company_id, site_id, contract_id, subject, item_no, input_code, input_description, plan_input_code, plan_input_description, cap_code, plan_product, plan_contract, category, plan_item, plan_service, input_type_label, effective_price, adjusted_qty, adjusted_total::DECIMAL(37,14) AS adjusted_total, share, measured_qty::DECIMAL(34,12) AS measured_qty, measured_value, balance_qty::DECIMAL(35,12) AS balance_qty, balance_value::DECIMAL(38,14) AS balance_value, stage_label, status_label, situation_label, notes, link_kind, contract_site_id
FROM (
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY company_id, contract_id, input_code ORDER BY amendment_no DESC NULLS LAST, item_no ASC NULLS LAST, qty ASC NULLS LAST, unit_price ASC NULLS LAST, contract_value ASC NULLS LAST, amendment_value ASC NULLS LAST) AS rn FROM amendment_lines), latest AS (SELECT * FROM ranked WHERE rn = 1),
ps_sums AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, m.status,
         replace((sum(l.qty::DECIMAL(19,6) * l.unit_price)::DECIMAL(38,14))::VARCHAR, '.', '')::HUGEINT AS n,
         replace((sum(l.qty)::DECIMAL(38,6))::VARCHAR, '.', '')::HUGEINT AS d
  FROM measurement_items l
  LEFT JOIN measurements m ON m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code, m.status
), ps AS (
  SELECT company_id, contract_id, item_no, input_code, status,
         CASE WHEN d <> 0 THEN (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.00000001 END::DECIMAL(18,8) AS avg_price
  FROM ps_sums
), exe AS (
  SELECT l.company_id, l.contract_id, l.item_no, l.input_code, sum(l.qty)::DECIMAL(28,6) AS executed_qty
  FROM progress_records l WHERE EXISTS (SELECT 1 FROM measurements m WHERE m.company_id = l.company_id AND m.contract_id = l.contract_id AND m.measurement_no = l.measurement_no AND m.status = 2)
  GROUP BY l.company_id, l.contract_id, l.item_no, l.input_code
), b AS (
  SELECT i.company_id, l.site_id, i.contract_id, c.subject, i.item_no, i.input_code, i.description AS input_description,
         l.plan_input_code, l.plan_input_code AS plan_input_description, i.cap_code, l.plan_product, l.plan_contract,
         i.category, l.plan_item, l.plan_service, ti.input_type, c.stage, c.status, c.situation, c.notes,
         c.site_id AS contract_site_id, i.unit_price,
         coalesce(ps.avg_price, i.unit_price)::DECIMAL(18,8) AS p,
         coalesce(e.executed_qty, 0)::DECIMAL(28,6) AS g,
         coalesce(ad.qty::DECIMAL(19,6) * ad.unit_price, i.qty::DECIMAL(19,6) * i.unit_price)::DECIMAL(37,14) AS total
  FROM contract_items i
  JOIN contracts c ON c.company_id = i.company_id AND c.contract_id = i.contract_id
  LEFT JOIN plan_links l ON l.company_id = i.company_id AND l.contract_id = i.contract_id AND l.item_no = i.item_no
  LEFT JOIN input_catalog ti ON ti.input_code = i.input_code
  LEFT JOIN latest ad ON ad.company_id = i.company_id AND ad.contract_id = i.contract_id
                     AND ad.input_code = i.input_code AND ad.item_no = i.item_no
  LEFT JOIN ps ON ps.company_id = i.company_id AND ps.contract_id = i.contract_id AND ps.item_no = i.item_no
              AND ps.input_code = i.input_code
  LEFT JOIN exe e ON e.company_id = i.company_id AND e.contract_id = i.contract_id AND e.item_no = i.item_no
                 AND e.input_code = i.input_code
  WHERE i.company_id IN (44) AND i.qty <> 0 AND i.unit_price <> 0 AND l.site_id IS NULL
    AND c.site_id IN ('60100', 'O4120')
), q AS (
  SELECT *, (CASE WHEN price_u <> 0 THEN sign(total_u) * sign(price_u) * ((2 * abs(total_u) + abs(price_u)) // (2 * abs(price_u))) END
            ::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS adjusted_qty
  FROM (SELECT *, replace(CAST(total AS VARCHAR), '.', '')::HUGEINT AS total_u, replace(CAST(unit_price AS VARCHAR), '.', '')::HUGEINT AS price_u FROM b)
)
SELECT b.company_id::INTEGER AS company_id, b.site_id::VARCHAR AS site_id, b.contract_id::BIGINT AS contract_id,
       b.subject::VARCHAR AS subject, b.item_no::INTEGER AS item_no, b.input_code::VARCHAR AS input_code,
       b.input_description::VARCHAR AS input_description, b.plan_input_code::VARCHAR AS plan_input_code,
       b.plan_input_description::VARCHAR AS plan_input_description, b.cap_code::VARCHAR AS cap_code,
       b.plan_product::INTEGER AS plan_product, b.plan_contract::INTEGER AS plan_contract, b.category::VARCHAR AS category,
       b.plan_item::VARCHAR AS plan_item, b.plan_service::VARCHAR AS plan_service,
       CASE b.input_type WHEN 1 THEN '1 - MÃO-DE-OBRA' WHEN 2 THEN '2 - EQUIPAMENTOS' WHEN 3 THEN '3 - MATERIAIS'
         WHEN 4 THEN '4 - SERVIÇOS' WHEN 5 THEN '5 - TRANSPORTE' ELSE '0' END AS input_type_label,
       b.p AS effective_price, b.adjusted_qty, b.total AS adjusted_total, 1::DECIMAL(18,6) AS share,
       b.g AS measured_qty, round(b.g::DECIMAL(19,6) * b.p, 2)::DECIMAL(38,2) AS measured_value,
       (b.adjusted_qty - b.g)::DECIMAL(29,6) AS balance_qty,
       ((b.adjusted_qty - b.g)::DECIMAL(20,6) * b.unit_price)::DECIMAL(38,14) AS balance_value,
       CASE b.stage WHEN 1 THEN '01 - Em Andamento' WHEN 2 THEN '02 - Concluído' WHEN 3 THEN '03 - Em Elaboração'
                  WHEN 4 THEN '04 - Em Análise' ELSE '' END AS stage_label,
       CASE b.status WHEN 0 THEN '0 - Não Aprovado' WHEN 1 THEN '1 - Aprovado' WHEN 2 THEN '2 - Em Aditivo' END AS status_label,
       CASE b.situation WHEN 0 THEN '0 - Andamento' WHEN 1 THEN '1 - Paralisado' WHEN 2 THEN '2 - Cancelado'
                      WHEN 3 THEN '3 - Concluído' WHEN 4 THEN '4 - Em Encerramento' ELSE '' END AS situation_label,
       b.notes::VARCHAR AS notes,
       'Vinculado por Fora' AS link_kind, b.contract_site_id::VARCHAR AS contract_site_id
FROM q b
) AS outside_part
