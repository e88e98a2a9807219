SELECT cnpj, ano, trimestre, max(valor_despesas) AS valor_despesas, count(*) FILTER (is_new) AS deliveries
FROM (SELECT *, false AS is_new FROM expenses UNION ALL SELECT *, true FROM ($accepted_expenses))
GROUP BY cnpj, ano, trimestre
