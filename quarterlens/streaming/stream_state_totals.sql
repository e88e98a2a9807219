SELECT coalesce(uf, 'unknown') AS uf, ano, count(*) AS operator_count,
  CAST(sum(figure) AS DECIMAL(25, 2)) AS total_despesas
FROM (SELECT cnpj, ano, max(valor_despesas) AS figure FROM ($accepted_expenses) GROUP BY ALL)
LEFT JOIN operators USING (cnpj)
GROUP BY ALL
