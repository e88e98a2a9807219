SELECT cnpj, ano, trimestre, max(valor_despesas) AS figure
FROM expenses
WHERE trimestre BETWEEN 1 AND 4
GROUP BY ALL
