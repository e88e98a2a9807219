SELECT *, cnpj_valid AND is_positive AND name_valid AS row_valid
FROM (
  SELECT *,
    $digits_are_valid AS cnpj_valid,
    coalesce(figure > 0, false) AS is_positive,
    coalesce(figure = 0, false) AS is_zero,
    coalesce(figure < 0, false) AS is_negative,
    coalesce(trim(razao_social, $blanks) <> '', false) AS name_valid
  FROM (
    SELECT *,
      nullif(regexp_replace(cnpj, '[^0-9]', '', 'g'), '') AS digits,
      trim(valor_despesas, $blanks) AS value_text,
      CASE WHEN regexp_full_match(value_text, $number) THEN TRY_CAST(value_text AS DOUBLE) END AS figure
    FROM consolidated_rows))
