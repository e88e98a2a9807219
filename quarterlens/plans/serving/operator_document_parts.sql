WITH parts AS (
  SELECT cnpj, (place + 499) // 500 AS part,
    list({period_label: ano || '-Q' || trimestre, valor_despesas: valor_despesas} ORDER BY place) AS history
  FROM (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC, id) AS place FROM expenses)
  GROUP BY ALL)
SELECT cnpj, razao_social, modalidade, uf,
  coalesce((SELECT max(total_despesas) FROM expense_totals t WHERE t.cnpj = o.cnpj), 0) AS total_despesas,
  coalesce(part, 1) AS part, coalesce(history, []) AS history
FROM operators o LEFT JOIN parts USING (cnpj)
