SELECT CAST(row_number() OVER (ORDER BY total DESC, uf) AS INTEGER) AS place,
  uf, operator_count, CAST(total AS DECIMAL(25, 2)) AS total_despesas,
  means[1] AS mean_per_row, means[2] AS mean_per_operator
FROM (
  SELECT *, list_transform([row_count, operator_count], lambda n: CAST(
    CAST(sign(total) * ((CAST(abs(total) * 200 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(30, 0)) * 0.01
    AS DECIMAL(25, 2))) AS means
  FROM (
    SELECT uf, count(DISTINCT cnpj) AS operator_count, count(*) AS row_count, sum(valor_despesas) AS total
    FROM expenses JOIN operators USING (cnpj)
    WHERE uf IS NOT NULL
    GROUP BY uf))
QUALIFY place <= 5
