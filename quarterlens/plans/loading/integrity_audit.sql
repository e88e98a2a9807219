SELECT 'expenses' AS table_name, CAST(id AS VARCHAR) AS row_key, problem
FROM (
  SELECT id, 'no_operator' AS problem FROM expenses ANTI JOIN operators USING (cnpj)
  UNION ALL SELECT id, 'bad_year' FROM expenses WHERE ano NOT BETWEEN 2020 AND 2099
  UNION ALL SELECT id, 'bad_quarter' FROM expenses WHERE trimestre NOT BETWEEN 1 AND 4
  UNION ALL SELECT id, 'repeated_period' FROM expenses
    QUALIFY row_number() OVER (PARTITION BY cnpj, ano, trimestre ORDER BY id) > 1)
UNION ALL
SELECT 'expense_totals', CAST(id AS VARCHAR),
  CASE WHEN t.cnpj IS NULL THEN 'no_tax_id' WHEN o.cnpj IS NULL THEN 'no_operator' ELSE 'state_differs' END
FROM expense_totals t LEFT JOIN operators o ON t.cnpj = o.cnpj
WHERE o.cnpj IS NULL OR o.uf <> t.uf
UNION ALL
SELECT 'operators', digits, 'bad_tax_id' FROM (SELECT cnpj AS digits FROM operators) WHERE NOT $digits_are_valid
UNION ALL
SELECT 'operators', cnpj, 'no_expenses' FROM operators ANTI JOIN expenses USING (cnpj)
