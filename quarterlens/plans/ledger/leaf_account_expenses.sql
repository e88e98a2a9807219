WITH codes AS (
  SELECT reg_ans, ano, trimestre, cd_conta_contabil AS code, sum(amount) AS amount
  FROM ($expense_lines)
  GROUP BY ALL)
SELECT reg_ans, ano, trimestre, count(*) FILTER (is_leaf) AS leaf_accounts,
  CAST(sum(amount) FILTER (is_leaf) AS DECIMAL(25, 2)) AS leaf_sum,
  CAST(sum(amount) AS DECIMAL(25, 2)) AS all_levels_sum,
  CAST(all_levels_sum - leaf_sum AS DECIMAL(25, 2)) AS double_counted
FROM (
  SELECT *, NOT EXISTS (
    SELECT 1 FROM codes b
    WHERE a.reg_ans = b.reg_ans AND a.ano = b.ano AND a.trimestre = b.trimestre
      AND b.code <> a.code AND starts_with(b.code, a.code)) AS is_leaf
  FROM codes a)
GROUP BY reg_ans, ano, trimestre
