SELECT term, uf, CAST(row_number() OVER (PARTITION BY term ORDER BY total DESC, uf) AS INTEGER) AS place,
  CAST(total AS DECIMAL(25, 2)) AS total_despesas, row_count
FROM (SELECT term, uf, sum(total_despesas) AS total, count(*) AS row_count FROM ($searched_totals) GROUP BY ALL)
