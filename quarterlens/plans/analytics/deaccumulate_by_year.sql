SELECT cnpj, ano, trimestre, figure AS year_to_date,
  CAST(figure - lag(figure, 1, 0) OVER w AS DECIMAL(25, 2)) AS quarter_expense,
  trimestre - lag(trimestre, 1, 0) OVER w AS quarters_covered
FROM ($quarter_figures)
WINDOW w AS (PARTITION BY cnpj, ano ORDER BY trimestre)
