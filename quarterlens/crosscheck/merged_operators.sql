SELECT cnpj,
  coalesce(d.registro_ans, o.registro_ans) AS registro_ans,
  coalesce(d.razao_social, o.razao_social) AS razao_social,
  coalesce(d.modalidade, o.modalidade) AS modalidade,
  coalesce(d.uf, o.uf) AS uf,
  last_row_id
FROM operators o FULL JOIN ($delivered_operators) d USING (cnpj)
