SELECT DISTINCT line_id, balance IS NOT NULL AS readable, amount,
  CAST(coalesce(grouped, 0) AS DECIMAL(25, 2)) AS amount_grouped
FROM ($parsed_lines)
