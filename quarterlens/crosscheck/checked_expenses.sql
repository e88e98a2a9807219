SELECT row_id, cnpj, razao_social,
  CASE WHEN regexp_full_match(year_text, $integer) THEN TRY_CAST(year_text AS INTEGER) END AS ano,
  CASE WHEN regexp_full_match(quarter_text, $integer) THEN TRY_CAST(quarter_text AS INTEGER) END AS trimestre,
  coalesce(regexp_full_match(value_text, $number), false) AS is_number,
  CASE WHEN is_number THEN TRY_CAST(value_text AS DECIMAL(15, 2)) END AS valor_despesas,
  coalesce(regexp_full_match(cnpj, '[0-9]{14}'), false) AS has_id,
  has_id AND length(razao_social) <= 255
    AND ano IS NOT NULL AND trimestre IS NOT NULL AND valor_despesas IS NOT NULL AS is_accepted
FROM (
  SELECT row_id,
    trim(translate(cnpj, './-', ''), $blanks) AS cnpj,
    coalesce(trim(razao_social, $blanks), 'NÃO INFORMADO') AS razao_social,
    trim(ano, $blanks) AS year_text,
    trim(replace(trimestre, 'T', ''), $blanks) AS quarter_text,
    trim(valor_despesas, $blanks) AS value_text
  FROM consolidated_rows)
