SELECT 'stored' AS origin, id AS source_id, cnpj, razao_social, ano, trimestre, valor_despesas,
  false AS new_operator
FROM expenses
UNION ALL
SELECT 'loaded', *, cnpj NOT IN (SELECT cnpj FROM operators) FROM ($accepted_expenses)
