WITH stored AS (SELECT cnpj FROM operators),
registered AS MATERIALIZED ($load_operators),
merged AS MATERIALIZED (WITH operators AS (FROM registered) FROM ($insert_missing_operators)),
spent AS (
  SELECT cnpj, count(*) AS n, sum(valor_despesas) AS amount FROM ($upsert_expenses_keep_greater) GROUP BY cnpj),
totalled AS (
  WITH operators AS (FROM merged)
  SELECT cnpj, count(*) AS n, sum(total_despesas) AS amount FROM ($upsert_totals_replace) GROUP BY cnpj)
SELECT cnpj, razao_social, uf,
  CASE WHEN cnpj IN (FROM stored) THEN 'stored' WHEN inserted THEN 'expenses' ELSE 'registry' END AS origin,
  coalesce(spent.n, 0) AS expense_rows, CAST(coalesce(spent.amount, 0) AS DECIMAL(25, 2)) AS expense_sum,
  coalesce(totalled.n, 0) AS total_rows, CAST(coalesce(totalled.amount, 0) AS DECIMAL(25, 2)) AS total_sum
FROM merged LEFT JOIN spent USING (cnpj) LEFT JOIN totalled USING (cnpj)
