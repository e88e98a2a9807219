SELECT id,
  CASE WHEN length(d) = 14 THEN format('{}.{}.{}/{}-{}', d[1:2], d[3:5], d[6:8], d[9:12], d[13:14])
    ELSE cnpj END AS cnpj_text,
  ano || '-Q' || trimestre AS period_label,
  minus || 'R$' || chr(160) || replace(whole, ',', '.') || ',' || fraction AS currency_text,
  minus || whole || '.' || fraction AS report_text,
  'R$ ' || CASE WHEN valor_despesas >= 1000000 THEN (tenths // 10) || '.' || (tenths % 10) || 'M'
    ELSE (sign(valor_despesas) * ((cents + 50000) // 100000)) || 'K' END AS short_text
FROM (
  SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS d,
    CASE WHEN valor_despesas < 0 THEN '-' ELSE '' END AS minus,
    CAST(abs(valor_despesas) * 100 AS BIGINT) AS cents, (cents + 5000000) // 10000000 AS tenths,
    format('{:,}', cents // 100) AS whole, format('{:02d}', cents % 100) AS fraction
  FROM expenses)
