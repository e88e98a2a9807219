WITH delivered AS (
  SELECT cnpj, ano, trimestre, max(valor_despesas) AS delivered_value FROM ($accepted_expenses) GROUP BY ALL),
kept AS (
  SELECT cnpj, ano, trimestre, max(valor_despesas) AS stored_value
  FROM expenses SEMI JOIN delivered USING (ano, trimestre)
  GROUP BY ALL)
SELECT cnpj, ano, trimestre, stored_value, delivered_value,
  CAST(delivered_value - stored_value AS DECIMAL(25, 2)) AS difference,
  CASE WHEN stored_value IS NULL THEN 'new' WHEN delivered_value IS NULL THEN 'undelivered'
    WHEN difference > 0 THEN 'raised' WHEN difference < 0 THEN 'lowered' ELSE 'same' END AS status
FROM kept FULL JOIN delivered USING (cnpj, ano, trimestre)
