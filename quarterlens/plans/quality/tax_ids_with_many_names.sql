SELECT digits AS cnpj, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS name_count,
  count(DISTINCT strip_accents(lower(trim(razao_social, $blanks)))) AS folded_count,
  first(razao_social ORDER BY n DESC, first_row) AS commonest_name
FROM (
  SELECT digits, razao_social, count(*) AS n, min(row_id) AS first_row
  FROM ($flagged_rows)
  WHERE digits IS NOT NULL AND razao_social IS NOT NULL
  GROUP BY ALL)
GROUP BY digits
HAVING count(*) > 1
