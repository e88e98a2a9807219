SELECT c.* EXCLUDE (received_at), list_filter([
    CASE WHEN NOT has_id THEN 'cnpj' END,
    CASE WHEN length(e.razao_social) > 255 THEN 'name' END,
    CASE WHEN e.trimestre IS NULL THEN 'quarter' END,
    CASE WHEN e.ano IS NULL THEN 'year' END,
    CASE WHEN NOT is_number THEN 'value' WHEN e.valor_despesas IS NULL THEN 'overflow' END
  ], lambda reason: reason IS NOT NULL) AS reasons
FROM consolidated_rows c JOIN ($checked_expenses) e USING (row_id)
WHERE NOT is_accepted
