SELECT id, cnpj, ano, trimestre, period_no, period_expense, previous_expense,
  CASE WHEN previous_expense > 0
    THEN (period_expense - previous_expense) * 100 / (previous_expense * 100) * 100 END AS growth_pct
FROM ($period_expenses)
