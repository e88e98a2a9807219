WITH operators AS (
  SELECT cnpj, razao_social, uf FROM ($delivered_operators)),
tax_ids AS (
  SELECT cnpj FROM operators UNION SELECT cnpj FROM ($accepted_expenses))
SELECT 'operators' AS table_name, count(*) AS rows_read, count(*) FILTER (is_accepted) AS accepted,
  count(*) FILTER (NOT has_id) AS skipped, count(*) FILTER (has_id AND NOT is_accepted) AS rejected,
  (SELECT count(*) FROM tax_ids) AS stored_rows, (SELECT count(*) FROM tax_ids) AS tax_ids,
  CAST(0 AS DECIMAL(25, 2)) AS value_sum
FROM ($checked_registry)
UNION ALL
SELECT 'expenses', count(*), count(*) FILTER (is_accepted), count(*) FILTER (NOT has_id),
  count(*) FILTER (has_id AND NOT is_accepted), count(*) FILTER (is_accepted),
  count(DISTINCT cnpj) FILTER (is_accepted),
  CAST(coalesce(sum(valor_despesas) FILTER (is_accepted), 0) AS DECIMAL(25, 2))
FROM ($checked_expenses)
UNION ALL
SELECT 'expense_totals', (SELECT count(*) FROM aggregated_rows), count(*), 0,
  (SELECT count(*) FROM aggregated_rows) - count(*), count(*), count(DISTINCT cnpj),
  CAST(coalesce(sum(total_despesas), 0) AS DECIMAL(25, 2))
FROM ($accepted_totals)
