SELECT oldest.razao_social, oldest.uf, oldest.cnpj, latest.total_despesas, latest.media_despesas,
  latest.desvio_padrao, latest.total_trimestres,
  CASE WHEN oldest.is_new THEN 'inserted' WHEN latest.is_new THEN 'replaced' ELSE 'kept' END AS outcome
FROM (
  SELECT first(pool ORDER BY is_new, id) AS oldest, last(pool ORDER BY is_new, id) AS latest
  FROM (SELECT *, false AS is_new FROM expense_totals UNION ALL SELECT *, true FROM ($accepted_totals)) pool
  GROUP BY strip_accents(lower(razao_social)), strip_accents(lower(uf)))
