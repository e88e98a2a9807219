WITH newest AS (
  SELECT DISTINCT ano, trimestre FROM ledger_lines ORDER BY ano DESC, trimestre DESC LIMIT 3),
consolidated_rows AS (
  SELECT 0 AS row_id, cnpj, razao_social, s.trimestre, CAST(s.ano AS VARCHAR) AS ano,
    CAST(valor_despesas AS VARCHAR) AS valor_despesas
  FROM ($ledger_sums) s JOIN newest n ON s.ano = n.ano AND s.trimestre = n.trimestre || 'T'
  WHERE (SELECT count(*) FROM newest) = 3),
aggregated_rows AS (
  SELECT 0 AS row_id, razao_social, uf,
    CAST(max(CAST(valor_despesas AS DECIMAL(25, 2))) AS VARCHAR) AS total_despesas,
    CAST(count(*) AS VARCHAR) AS qtd_trimestres,
    CAST(max(figure) / count(*) AS VARCHAR) AS media_despesas, '0' AS desvio_padrao
  FROM ($enriched_rows)
  WHERE uf IS NOT NULL
  GROUP BY razao_social, uf),
operators AS (
  SELECT cnpj, razao_social, uf FROM ($delivered_operators)),
filings AS (
  SELECT uf, count(*) AS n FROM ($accepted_expenses) JOIN operators USING (cnpj) GROUP BY uf)
SELECT uf, CAST(sum(total_despesas) AS DECIMAL(25, 2)) AS total_despesas, count(*) AS total_rows,
  count(cnpj) AS linked_rows, coalesce(max(n), 0) AS expense_rows
FROM ($accepted_totals) LEFT JOIN filings USING (uf)
GROUP BY uf
