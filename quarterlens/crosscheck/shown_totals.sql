SELECT t.id, t.cnpj, t.razao_social AS own_name, coalesce(o.razao_social, t.razao_social) AS razao_social,
  coalesce(o.uf, t.uf) AS uf, t.total_despesas
FROM expense_totals t LEFT JOIN operators o ON t.cnpj = o.cnpj
