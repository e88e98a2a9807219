-- levenshtein counts bytes, so each pair is first spelled in one-byte characters.
WITH pairs AS (
  SELECT id, cnpj, levenshtein(translate(a, alphabet, narrow), translate(b, alphabet, narrow)) AS edits
  FROM (
    SELECT id, o.cnpj,
      strip_accents(lower(t.razao_social)) AS a, strip_accents(lower(o.razao_social)) AS b,
      array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS alphabet,
      array_to_string(list_transform(range(1, 128), lambda code: chr(CAST(code AS INTEGER))), '') AS narrow
    FROM expense_totals t JOIN operators o USING (uf)
    WHERE t.cnpj IS NULL))
SELECT id, count(p.cnpj) AS candidates, first(p.cnpj ORDER BY edits, p.cnpj) AS cnpj,
  CAST(min(edits) AS INTEGER) AS distance
FROM expense_totals t LEFT JOIN (SELECT * FROM pairs WHERE edits <= 2) p USING (id)
WHERE t.cnpj IS NULL
GROUP BY id
