SELECT *, lag(period_expense) OVER (PARTITION BY cnpj ORDER BY period_no) AS previous_expense
FROM (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS period_no,
    CAST(valor_despesas - coalesce(lag(valor_despesas) OVER w, 0) AS DECIMAL(25, 2)) AS period_expense
  FROM expenses
  WHERE valor_despesas > 0
  WINDOW w AS (PARTITION BY cnpj ORDER BY ano, trimestre, id))
