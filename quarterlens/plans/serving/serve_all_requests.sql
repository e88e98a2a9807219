WITH unfiltered AS MATERIALIZED ($dashboard_statistics),
tops AS (
  SELECT term, list(cnpj ORDER BY place) AS cnpjs FROM ($searched_top_operators) GROUP BY term
  UNION ALL SELECT '', list(cnpj ORDER BY place) FROM unfiltered WHERE panel = 'top'),
by_state AS (
  SELECT term, list(uf ORDER BY place) AS states FROM ($searched_state_totals) GROUP BY term
  UNION ALL SELECT '', list(uf ORDER BY place) FROM unfiltered WHERE panel = 'state'),
answers(request_id, item_count, total, cnpjs, states) AS (
  SELECT request_id, total_items, NULL, coalesce(list(cnpj ORDER BY place) FILTER (place > 0), []), NULL
  FROM ($serve_operator_search) GROUP BY request_id, total_items
  UNION ALL
  SELECT request_id, qtd_trimestres, total_despesas, [cnpj], NULL FROM ($serve_operator_detail) WHERE found
  UNION ALL
  SELECT request_id, count(*), sum(valor_despesas), [cnpj], NULL
  FROM ($serve_operator_history) GROUP BY request_id, cnpj
  UNION ALL
  SELECT request_id, operator_count, total, coalesce(cnpjs, []), coalesce(states, [])
  FROM ($searches) JOIN ($serve_searched_statistics) USING (term)
    LEFT JOIN tops USING (term) LEFT JOIN by_state USING (term)
  WHERE route = 'statistics')
SELECT request_id, route,
  CASE WHEN item_count IS NOT NULL THEN 200 WHEN route = 'list' THEN 422 ELSE 404 END AS status,
  item_count, CAST(total AS DECIMAL(25, 2)) AS total, cnpjs, states
FROM api_requests LEFT JOIN answers USING (request_id)
