WITH spellings AS (
  SELECT cnpj, count(*) AS occurrences, regexp_replace(cnpj, '[^0-9]', '', 'g') AS bare
  FROM (SELECT cnpj FROM registry_rows UNION ALL SELECT cnpj FROM consolidated_rows)
  WHERE cnpj IS NOT NULL
  GROUP BY cnpj),
padded AS (
  SELECT *, $digits_are_valid AS checks_out FROM (SELECT *, lpad(bare, 14, '0') AS digits FROM spellings))
SELECT cnpj, occurrences, bare AS digits,
  regexp_full_match(trim(translate(cnpj, './-', ''), $blanks), '[0-9]{14}') AS loadable,
  length(bare) = 14 AND checks_out AS is_valid,
  CASE WHEN length(bare) < 14 AND checks_out THEN padded.digits END AS repaired
FROM padded
