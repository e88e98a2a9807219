SELECT 'stored' AS origin, id AS source_id, * EXCLUDE (id) FROM expense_totals
UNION ALL
SELECT 'loaded', * FROM ($accepted_totals)
