SELECT cnpj, ano, trimestre, first(razao_social ORDER BY is_new, id) AS razao_social,
  max(valor_despesas) AS valor_despesas,
  CASE WHEN bool_and(is_new) THEN 'inserted'
    WHEN max(valor_despesas) > max(valor_despesas) FILTER (NOT is_new) THEN 'raised'
    ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_new FROM expenses UNION ALL SELECT *, true FROM ($accepted_expenses))
GROUP BY cnpj, ano, trimestre
