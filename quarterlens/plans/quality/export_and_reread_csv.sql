SELECT row_id, nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social,
  nullif(trimestre, '') AS trimestre, nullif(ano, '') AS ano, nullif(valor_despesas, '') AS valor_despesas
FROM consolidated_rows
