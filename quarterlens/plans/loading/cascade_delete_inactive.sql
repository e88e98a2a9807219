SELECT cnpj, deleted,
  CASE WHEN deleted THEN 0 ELSE filings END AS expenses_left,
  CASE WHEN deleted THEN filings ELSE 0 END AS expenses_removed,
  CAST(CASE WHEN deleted THEN coalesce(spent, 0) ELSE 0 END AS DECIMAL(25, 2)) AS value_removed,
  CASE WHEN deleted THEN totals ELSE 0 END AS totals_orphaned
FROM (
  SELECT cnpj,
    NOT EXISTS (SELECT 1 FROM registry_rows r WHERE trim(translate(r.cnpj, './-', ''), $blanks) = o.cnpj) AS deleted,
    (SELECT count(*) FROM expenses e WHERE e.cnpj = o.cnpj) AS filings,
    (SELECT sum(valor_despesas) FROM expenses e WHERE e.cnpj = o.cnpj) AS spent,
    (SELECT count(*) FROM expense_totals t WHERE t.cnpj = o.cnpj) AS totals
  FROM operators o)
