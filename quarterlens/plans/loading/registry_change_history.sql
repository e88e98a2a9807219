SELECT cnpj, CAST(row_number() OVER w AS INTEGER) AS version_no, registro_ans AS registro_operadora,
  razao_social, modalidade, uf, row_id AS from_row_id, lead(row_id) OVER w AS until_row_id
FROM (
  SELECT *, [registro_ans, razao_social, modalidade, uf] AS entry
  FROM ($checked_registry)
  WHERE is_accepted
  QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY cnpj ORDER BY row_id))
WINDOW w AS (PARTITION BY cnpj ORDER BY row_id)
