WITH best AS (
  SELECT * FROM expense_totals
  QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY total_despesas DESC, uf, id) = 1),
details AS (
  SELECT o.*, coalesce(total_despesas, 0) AS total_despesas, coalesce(media_despesas, 0) AS media_despesas,
    coalesce(nullif(total_trimestres, 0), (SELECT count(*) FROM expenses e WHERE e.cnpj = o.cnpj)) AS qtd_trimestres
  FROM operators o LEFT JOIN best USING (cnpj))
SELECT request_id, asked AS cnpj, d.cnpj IS NOT NULL AS found, d.* EXCLUDE (cnpj)
FROM (SELECT request_id, trim(translate(cnpj, './-', ''), $blanks) AS asked FROM api_requests WHERE route = 'detail')
LEFT JOIN details d ON d.cnpj = asked
