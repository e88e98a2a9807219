SELECT statement_no, title, row_count, CAST(coalesce(total, 0) AS DECIMAL(25, 2)) AS control_total
FROM (
  SELECT 1 AS statement_no, 'growth_top5' AS title, count(*) AS row_count, sum(period_expense) AS total
  FROM ($growth_top5)
  UNION ALL SELECT 2, 'state_distribution_top5', count(*), sum(total_despesas)
  FROM ($state_distribution_top5)
  UNION ALL SELECT 3, 'above_average_count', 1, count(DISTINCT cnpj) FROM ($above_average_groups)
  UNION ALL SELECT 4, 'above_average_list', count(*), CAST(sum(quarters_above) AS BIGINT)
  FROM ($above_average_groups))
