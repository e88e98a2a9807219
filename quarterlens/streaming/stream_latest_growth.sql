SELECT cnpj, ano, trimestre, CAST(a - b AS DECIMAL(25, 2)) AS period_expense,
  CASE WHEN b > c THEN ((a - b) - (b - c)) * 100 / ((b - c) * 100) * 100 END AS growth_pct
FROM (
  SELECT *, lead(a, 1, 0) OVER w AS b, lead(a, 2, 0) OVER w AS c
  FROM (
    SELECT cnpj, ano, trimestre, max(valor_despesas) AS a
    FROM ($accepted_expenses)
    WHERE valor_despesas > 0
    GROUP BY ALL)
  WINDOW w AS (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC)
  QUALIFY row_number() OVER w = 1)
