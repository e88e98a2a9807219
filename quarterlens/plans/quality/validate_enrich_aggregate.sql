SELECT razao_social, uf, max(figure) AS total_despesas, count(trimestre) AS qtd_trimestres,
  min(figure) AS min_despesa, max(figure) AS max_despesa,
  max(figure) / nullif(count(trimestre), 0) AS media_despesas,
  CAST(0 AS DOUBLE) AS desvio_padrao, CAST(0 AS DOUBLE) AS coef_variacao
FROM ($enriched_rows)
WHERE razao_social IS NOT NULL AND uf IS NOT NULL
GROUP BY razao_social, uf
