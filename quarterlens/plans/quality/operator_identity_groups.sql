WITH RECURSIVE holdings AS (
  SELECT DISTINCT regexp_replace(cnpj, '[^0-9]', '', 'g') AS id,
    nullif(trim(registro_operadora, $blanks), '') AS registro
  FROM registry_rows
  WHERE length(id) = 14 AND id <> repeat(id[1], 14)),
reach(id, other) AS (
  SELECT id, id FROM holdings
  UNION
  SELECT r.id, b.id FROM reach r JOIN holdings a ON a.id = r.other JOIN holdings b USING (registro))
SELECT r.id AS cnpj, min(other) AS group_cnpj, count(DISTINCT other) AS group_size,
  count(DISTINCT registro) AS registrations
FROM reach r JOIN holdings h ON h.id = r.other
GROUP BY r.id
