SELECT cnpj,
  arg_max(registro_ans, row_id) FILTER (registro_ans IS NOT NULL) AS registro_ans,
  arg_max(razao_social, row_id) AS razao_social,
  arg_max(modalidade, row_id) FILTER (modalidade IS NOT NULL) AS modalidade,
  arg_max(uf, row_id) FILTER (uf IS NOT NULL) AS uf,
  max(row_id) AS last_row_id
FROM ($checked_registry)
WHERE is_accepted
GROUP BY cnpj
