WITH figures AS ($quarter_figures),
years AS (
  SELECT cnpj, ano, max(figure) AS total_despesas, CAST(count(*) AS INTEGER) AS quarters_filed,
    max(trimestre) AS last_quarter, arg_max(figure, trimestre) AS last_figure
  FROM figures
  GROUP BY cnpj, ano)
SELECT y.* EXCLUDE (last_figure), total_despesas / quarters_filed AS media_despesas,
  CASE WHEN f.figure > 0 THEN (last_figure - f.figure) * 100 / (f.figure * 100) * 100 END AS growth_pct
FROM years y
LEFT JOIN figures f ON f.cnpj = y.cnpj AND f.ano = CAST(y.ano AS BIGINT) - 1 AND f.trimestre = last_quarter
