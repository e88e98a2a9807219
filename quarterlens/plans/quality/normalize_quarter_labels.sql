SELECT row_id,
  coalesce(nullif(regexp_extract(c.trimestre, '[1-4]'), '') || 'T', upper(c.trimestre)) AS label,
  e.trimestre AS quarter_no, e.ano AS year_no,
  coalesce(e.ano BETWEEN 2020 AND 2099 AND e.trimestre BETWEEN 1 AND 4, false) AS in_range,
  CASE WHEN in_range THEN e.ano || '-Q' || e.trimestre END AS period_label
FROM consolidated_rows c JOIN ($checked_expenses) e USING (row_id)
