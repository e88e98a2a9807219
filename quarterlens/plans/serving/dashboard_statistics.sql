WITH shown AS ($shown_totals)
SELECT 'summary' AS panel, 1 AS place, CAST(NULL AS VARCHAR) AS cnpj, CAST(NULL AS VARCHAR) AS razao_social,
  CAST(NULL AS VARCHAR) AS uf, (SELECT count(*) FROM operators) AS row_count,
  CAST(coalesce(sum(total_despesas), 0) AS DECIMAL(25, 2)) AS total, coalesce(avg(total_despesas), 0) AS mean
FROM shown
UNION ALL
SELECT 'top', CAST(row_number() OVER (ORDER BY total_despesas DESC, id) AS INTEGER) AS place,
  cnpj, razao_social, uf, NULL, total_despesas, NULL
FROM shown QUALIFY place <= 5
UNION ALL
SELECT 'state', CAST(row_number() OVER (ORDER BY sum(total_despesas) DESC, uf) AS INTEGER),
  NULL, NULL, uf, count(*), CAST(sum(total_despesas) AS DECIMAL(25, 2)), NULL
FROM shown GROUP BY uf
