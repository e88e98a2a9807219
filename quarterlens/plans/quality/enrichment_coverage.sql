SELECT count(*) AS total_rows, count(registro_ans) AS with_registry,
  total_rows - with_registry AS without_registry,
  100 * with_registry / nullif(total_rows, 0) AS with_pct,
  100 * without_registry / nullif(total_rows, 0) AS without_pct,
  (SELECT count(*) - count(DISTINCT regexp_replace(cnpj, '[^0-9]', '', 'g'))
   FROM registry_rows WHERE regexp_matches(cnpj, '[0-9]')) AS registry_duplicates
FROM ($enriched_rows)
