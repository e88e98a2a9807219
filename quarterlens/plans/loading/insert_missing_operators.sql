SELECT *, false AS inserted FROM operators
UNION ALL
SELECT cnpj, NULL, arg_min(razao_social, row_id), NULL, NULL, true
FROM ($accepted_expenses)
WHERE cnpj NOT IN (SELECT cnpj FROM operators)
GROUP BY cnpj
