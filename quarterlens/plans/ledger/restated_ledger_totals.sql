SELECT reg_ans, ano, trimestre,
  CAST(sum(amount) FILTER (age = 1) AS DECIMAL(25, 2)) AS valor_despesas,
  count(*) FILTER (age = 1) AS accounts,
  count(*) FILTER (age > 1) AS superseded
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY reg_ans, ano, trimestre, cd_conta_contabil ORDER BY received_at DESC, line_id DESC) AS age
  FROM (SELECT DISTINCT * FROM ($expense_lines)))
GROUP BY reg_ans, ano, trimestre
