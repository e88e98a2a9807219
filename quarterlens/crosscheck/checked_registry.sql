SELECT *,
  coalesce(regexp_full_match(cnpj, '[0-9]{14}'), false) AS has_id,
  has_id AND coalesce(length(registro_ans), 0) <= 6 AND length(razao_social) <= 255
    AND coalesce(length(modalidade), 0) <= 100 AS is_accepted
FROM (
  SELECT row_id,
    trim(translate(cnpj, './-', ''), $blanks) AS cnpj,
    trim(registro_operadora, $blanks) AS registro_ans,
    coalesce(trim(razao_social, $blanks), 'NÃO INFORMADO') AS razao_social,
    trim(modalidade, $blanks) AS modalidade,
    list_intersect([upper(trim(uf, $blanks))], string_split(
      'AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '))[1] AS uf
  FROM registry_rows)
