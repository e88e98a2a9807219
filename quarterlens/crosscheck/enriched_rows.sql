SELECT c.*, r.registro_operadora AS registro_ans, r.modalidade, r.uf
FROM ($flagged_rows) c
LEFT JOIN (
  SELECT *
  FROM (SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits FROM registry_rows)
  QUALIFY row_number() OVER (PARTITION BY digits ORDER BY row_id) = 1
) r USING (digits)
