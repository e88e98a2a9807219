SELECT CAST(row_number() OVER (ORDER BY rise / base DESC, id) AS INTEGER) AS place,
  cnpj, razao_social, ano || '-Q' || trimestre AS period_label, period_expense,
  CAST(CAST(sign(rise) * ((abs(rise) * 20000 + base) // (2 * base)) AS DECIMAL(30, 0)) * 0.01
    AS DECIMAL(25, 2)) AS growth_pct
FROM (
  SELECT *, CAST(previous_expense * 100 AS HUGEINT) AS base, CAST(period_expense * 100 AS HUGEINT) - base AS rise
  FROM ($period_expenses)
  WHERE previous_expense > 0)
QUALIFY place <= 5
