SELECT count(DISTINCT cnpj) AS operator_count,
  'Operators repeatedly above their quarter''s average' AS description
FROM ($above_average_groups)
