SELECT request_id,
  CAST(row_number() OVER (PARTITION BY request_id ORDER BY ano DESC, trimestre DESC, id) AS INTEGER) AS place,
  o.cnpj, o.razao_social, ano, trimestre, valor_despesas, ano || '-Q' || trimestre AS period_label,
  ano BETWEEN 2020 AND 2099 AND trimestre BETWEEN 1 AND 4 AS in_range
FROM api_requests r
JOIN operators o ON o.cnpj = trim(translate(r.cnpj, './-', ''), $blanks)
JOIN expenses e ON e.cnpj = o.cnpj
WHERE route = 'history'
