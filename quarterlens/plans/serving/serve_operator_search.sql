WITH asked AS (
  SELECT request_id, wanted, page_size, (CAST(page_no AS BIGINT) - 1) * page_size AS skipped
  FROM ($searches)
  WHERE route = 'list' AND page_no >= 1 AND page_size BETWEEN 1 AND 100),
hits AS (
  SELECT request_id, o.*, row_number() OVER (PARTITION BY request_id ORDER BY folded, cnpj) - skipped AS spot
  FROM asked JOIN (SELECT *, strip_accents(lower(razao_social)) AS folded FROM operators) o
    ON folded LIKE wanted OR lower(cnpj) LIKE wanted),
counts AS (
  SELECT request_id, count(cnpj) AS total_items FROM asked LEFT JOIN hits USING (request_id) GROUP BY ALL)
SELECT a.request_id, CAST(coalesce(spot, 0) AS INTEGER) AS place, cnpj, razao_social, modalidade, uf,
  total_items, (total_items + page_size - 1) // page_size AS total_pages
FROM asked a JOIN counts USING (request_id)
LEFT JOIN hits h ON h.request_id = a.request_id AND spot BETWEEN 1 AND page_size
