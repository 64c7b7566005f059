-- Every item with its catalog input type and the type's report label.
SELECT i.company_id::INTEGER AS company_id, i.contract_id::BIGINT AS contract_id, i.item_no::INTEGER AS item_no,
       i.input_code::VARCHAR AS input_code, k.input_type::INTEGER AS input_type,
       CASE k.input_type
         WHEN 1 THEN '1 - MÃO-DE-OBRA' WHEN 2 THEN '2 - EQUIPAMENTOS' WHEN 3 THEN '3 - MATERIAIS'
         WHEN 4 THEN '4 - SERVIÇOS' WHEN 5 THEN '5 - TRANSPORTE' ELSE '0'
       END AS input_type_label
FROM contract_items i
LEFT JOIN input_catalog k ON k.input_code = i.input_code
