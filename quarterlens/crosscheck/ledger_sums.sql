SELECT s.reg_ans, ano, trimestre || 'T' AS trimestre,
  regexp_replace(coalesce(r.cnpj, s.reg_ans), '[^0-9]', '', 'g') AS cnpj,
  coalesce(r.name, 'Operadora ' || s.reg_ans) AS razao_social,
  CAST(total AS DECIMAL(25, 2)) AS valor_despesas
FROM (SELECT reg_ans, ano, trimestre, sum(amount) AS total FROM ($expense_lines) GROUP BY ALL) s
LEFT JOIN (
  SELECT trim(registro_operadora, $blanks) AS reg_ans, cnpj, trim(razao_social, $blanks) AS name
  FROM registry_rows
  WHERE trim(cnpj, $blanks) <> '' AND name <> ''
  QUALIFY row_number() OVER (PARTITION BY trim(registro_operadora, $blanks) ORDER BY row_id DESC) = 1
) r USING (reg_ans)
