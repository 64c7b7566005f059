-- Each contract's stage, approval status and situation decoded into report labels.
SELECT company_id::INTEGER AS company_id, contract_id::BIGINT AS contract_id,
       CASE stage WHEN 1 THEN '01 - Em Andamento' WHEN 2 THEN '02 - Concluído' WHEN 3 THEN '03 - Em Elaboração'
                  WHEN 4 THEN '04 - Em Análise' ELSE '' END AS stage_label,
       CASE status WHEN 0 THEN '0 - Não Aprovado' WHEN 1 THEN '1 - Aprovado' WHEN 2 THEN '2 - Em Aditivo' END AS status_label,
       CASE situation WHEN 0 THEN '0 - Andamento' WHEN 1 THEN '1 - Paralisado' WHEN 2 THEN '2 - Cancelado'
                      WHEN 3 THEN '3 - Concluído' WHEN 4 THEN '4 - Em Encerramento' ELSE '' END AS situation_label
FROM contracts
