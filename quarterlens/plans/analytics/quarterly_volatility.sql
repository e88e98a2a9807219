WITH figures AS ($quarter_figures),
spending AS (
  SELECT a.cnpj, a.figure - coalesce(b.figure, 0) AS spent
  FROM figures a LEFT JOIN figures b ON a.cnpj = b.cnpj AND a.ano = b.ano AND a.trimestre = b.trimestre + 1
  WHERE a.trimestre = 1 OR b.figure IS NOT NULL)
SELECT cnpj, count(*) AS quarters, avg(spent) AS media_despesas, stddev_pop(spent) AS desvio_padrao,
  CASE WHEN media_despesas > 0 THEN desvio_padrao / media_despesas * 100 ELSE 0 END AS coef_variacao
FROM spending
GROUP BY cnpj
