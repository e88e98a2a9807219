WITH balances AS (
  SELECT source_file, reg_ans, cd_conta_contabil AS account, CAST(sum(amount) AS DECIMAL(25, 2)) AS balance
  FROM (SELECT DISTINCT * FROM ($parsed_lines))
  WHERE reg_ans <> '' AND regexp_full_match(cd_conta_contabil, '[0-9]+')
  GROUP BY ALL),
links AS (
  SELECT p.*, c.balance AS child_balance
  FROM balances c JOIN balances p USING (source_file, reg_ans)
  WHERE c.account <> p.account AND starts_with(c.account, p.account)
  QUALIFY row_number() OVER (PARTITION BY source_file, reg_ans, c.account ORDER BY length(p.account) DESC) = 1)
SELECT source_file, reg_ans, account, count(*) AS children, balance,
  CAST(sum(child_balance) AS DECIMAL(25, 2)) AS children_sum,
  CAST(balance - sum(child_balance) AS DECIMAL(25, 2)) AS difference
FROM links
GROUP BY source_file, reg_ans, account, balance
HAVING difference <> 0
