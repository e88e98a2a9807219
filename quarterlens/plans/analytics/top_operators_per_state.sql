SELECT uf, ano, CAST(row_number() OVER (w ORDER BY figure DESC, cnpj) AS INTEGER) AS place,
  cnpj, razao_social, figure AS total_despesas,
  CASE WHEN sum(figure) OVER w > 0 THEN figure * 100 / (sum(figure) OVER w * 100) * 100 END AS share_pct
FROM (SELECT cnpj, ano, max(valor_despesas) AS figure FROM expenses GROUP BY ALL) JOIN operators USING (cnpj)
WHERE uf IS NOT NULL
WINDOW w AS (PARTITION BY uf, ano)
QUALIFY place <= 5
