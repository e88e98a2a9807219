SELECT cnpj, razao_social, ahead // 10 + 1 AS page, CAST(ahead % 10 + 1 AS INTEGER) AS place,
  (count(*) OVER () + 9) // 10 AS total_pages
FROM (SELECT *, row_number() OVER (ORDER BY strip_accents(lower(razao_social)), cnpj) - 1 AS ahead FROM operators)
