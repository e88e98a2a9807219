SELECT cnpj, razao_social, modalidade, uf,
  coalesce((SELECT max(total_despesas) FROM expense_totals t WHERE t.cnpj = o.cnpj), 0) AS total_despesas,
  coalesce((
    SELECT list({period_label: ano || '-Q' || trimestre, valor_despesas: valor_despesas}
      ORDER BY ano DESC, trimestre DESC, id)
    FROM expenses e WHERE e.cnpj = o.cnpj), []) AS history
FROM operators o
