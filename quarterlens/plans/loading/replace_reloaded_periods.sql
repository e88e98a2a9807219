WITH delivered AS ($accepted_expenses)
SELECT ano, trimestre, outcome, count(*) AS row_count, count(DISTINCT cnpj) AS operator_count,
  CAST(sum(valor_despesas) AS DECIMAL(25, 2)) AS value_sum
FROM (
  SELECT *, 'kept' AS outcome FROM expenses ANTI JOIN delivered USING (ano, trimestre)
  UNION ALL SELECT *, 'replaced' FROM delivered SEMI JOIN expenses USING (ano, trimestre)
  UNION ALL SELECT *, 'added' FROM delivered ANTI JOIN expenses USING (ano, trimestre))
GROUP BY ano, trimestre, outcome
