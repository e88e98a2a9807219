SELECT CAST(row_number() OVER (ORDER BY total DESC, uf) AS INTEGER) AS place, uf, operator_count,
  CAST(total AS DECIMAL(25, 2)) AS total_despesas,
  total * 100 / nullif(sum(total) OVER () * 100, 0) * 100 AS share_pct
FROM (SELECT uf, count(DISTINCT cnpj) AS operator_count, sum(total_despesas) AS total FROM ($shown_totals) GROUP BY uf)
QUALIFY place <= 10
