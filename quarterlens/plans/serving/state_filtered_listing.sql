WITH asked AS (
  SELECT request_id, wanted, page_size, (CAST(page_no AS BIGINT) - 1) * page_size AS skipped,
    upper(trim(uf, $blanks)) AS state
  FROM ($searches)
  WHERE route = 'list' AND page_no >= 1 AND page_size BETWEEN 1 AND 100 AND state <> ''),
hits AS (
  SELECT request_id, list(cnpj ORDER BY folded, cnpj) AS ids
  FROM asked JOIN (SELECT *, strip_accents(lower(razao_social)) AS folded FROM operators)
    ON uf = state AND (folded LIKE wanted OR lower(cnpj) LIKE wanted)
  GROUP BY request_id)
SELECT request_id, coalesce(len(ids), 0) AS total_items,
  (total_items + page_size - 1) // page_size AS total_pages,
  coalesce(ids[skipped + 1:skipped + page_size], []) AS cnpjs
FROM asked LEFT JOIN hits USING (request_id)
