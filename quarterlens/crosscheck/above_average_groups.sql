SELECT cnpj, arg_min(razao_social, id) AS razao_social,
  count(*) FILTER (is_above) AS quarters_above, count(*) AS quarters_total,
  CAST(CAST(sign(sum(valor_despesas))
    * ((CAST(abs(sum(valor_despesas)) * 200 AS HUGEINT) + count(*)) // (2 * count(*)))
    AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(15, 2)) AS media_despesas
FROM (
  SELECT *, valor_despesas * count(*) OVER w > sum(valor_despesas) OVER w AS is_above
  FROM expenses
  WINDOW w AS (PARTITION BY ano, trimestre)) e
GROUP BY cnpj, strip_accents(lower(e.razao_social))
HAVING quarters_above >= 2
