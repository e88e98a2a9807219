SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY total_despesas DESC, id) AS INTEGER) AS place,
  cnpj, razao_social, uf, total_despesas
FROM ($searched_totals)
QUALIFY place <= 5
