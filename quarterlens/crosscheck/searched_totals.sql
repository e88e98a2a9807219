SELECT term, t.*
FROM (SELECT DISTINCT term, wanted FROM ($searches) WHERE route = 'statistics' AND term <> '')
JOIN ($shown_totals) t
  ON strip_accents(lower(own_name)) LIKE wanted OR strip_accents(lower(razao_social)) LIKE wanted
  OR strip_accents(lower(cnpj)) LIKE wanted
