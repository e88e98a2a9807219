WITH annual AS (
  SELECT ano, coalesce(uf, 'unknown') AS uf, coalesce(modalidade, 'unknown') AS modalidade, figure
  FROM (SELECT cnpj, ano, max(valor_despesas) AS figure FROM expenses GROUP BY ALL)
  LEFT JOIN operators USING (cnpj))
SELECT ano, grain, uf, modalidade, count(*) AS operator_count,
  CAST(sum(figure) AS DECIMAL(25, 2)) AS total_despesas, avg(figure) AS mean_per_operator
FROM (
  SELECT 'state_plan' AS grain, * FROM annual
  UNION ALL SELECT 'state', ano, uf, '*', figure FROM annual
  UNION ALL SELECT 'plan', ano, '*', modalidade, figure FROM annual
  UNION ALL SELECT 'all', ano, '*', '*', figure FROM annual)
GROUP BY ano, grain, uf, modalidade
