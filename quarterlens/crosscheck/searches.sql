SELECT *, coalesce(page, 1) AS page_no, coalesce(page_limit, 10) AS page_size,
  coalesce(translate(busca, './-', ''), '') AS term,
  '%' || strip_accents(lower(term)) || '%' AS wanted
FROM api_requests
