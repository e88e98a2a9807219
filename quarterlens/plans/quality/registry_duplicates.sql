WITH entries AS (
  SELECT row_id, list_transform(
    [regexp_replace(cnpj, '[^0-9]', '', 'g'), registro_operadora, razao_social, modalidade, uf],
    lambda x: trim(x, $blanks)) AS entry
  FROM registry_rows)
SELECT key_kind, key_value, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
  arg_min(entry, row_id) IS DISTINCT FROM arg_max(entry, row_id) AS choice_matters
FROM (
  SELECT *, 'cnpj' AS key_kind, entry[1] AS key_value FROM entries
  UNION ALL SELECT *, 'registro', entry[2] FROM entries)
WHERE key_value <> ''
GROUP BY key_kind, key_value
HAVING count(*) > 1
