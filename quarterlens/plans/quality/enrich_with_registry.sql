SELECT row_id, cnpj, razao_social, trimestre, ano, valor_despesas, registro_ans, modalidade, uf,
  registro_ans IS NOT NULL AS has_registry
FROM ($enriched_rows)
