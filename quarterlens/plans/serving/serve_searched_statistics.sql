WITH terms AS (
  SELECT term, wanted, count(*) AS requests FROM ($searches) WHERE route = 'statistics' GROUP BY ALL),
hits AS (
  SELECT term, cnpj
  FROM terms JOIN operators ON strip_accents(lower(razao_social)) LIKE wanted OR lower(cnpj) LIKE wanted),
figures AS (
  SELECT term, total_despesas FROM hits JOIN expense_totals USING (cnpj) WHERE term <> ''
  UNION ALL SELECT '', total_despesas FROM expense_totals)
SELECT t.term, requests, (SELECT count(*) FROM hits h WHERE h.term = t.term) AS operator_count,
  CAST(coalesce(sum(total_despesas), 0) AS DECIMAL(25, 2)) AS total, coalesce(avg(total_despesas), 0) AS mean
FROM terms t LEFT JOIN figures f ON f.term = t.term
GROUP BY t.term, requests
