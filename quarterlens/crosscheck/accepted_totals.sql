SELECT row_id,
  (SELECT min(o.cnpj) FROM operators o
   WHERE strip_accents(lower(o.razao_social)) = strip_accents(lower(t.name))
     AND strip_accents(lower(o.uf)) = strip_accents(lower(t.state))) AS cnpj,
  name AS razao_social, state AS uf,
  figures[1] AS total_despesas, figures[2] AS media_despesas, figures[3] AS desvio_padrao,
  TRY_CAST(quarters AS INTEGER) AS total_trimestres
FROM (
  SELECT row_id, trim(razao_social, $blanks) AS name, upper(trim(uf, $blanks)) AS state,
    trim(qtd_trimestres, $blanks) AS quarters, desvio_padrao IS NULL AS lacks_deviation,
    list_transform(
      list_transform([total_despesas, media_despesas, desvio_padrao], lambda x: trim(x, $blanks)),
      lambda x: CASE WHEN regexp_full_match(x, $number) THEN TRY_CAST(x AS DECIMAL(15, 2)) END) AS figures
  FROM aggregated_rows) t
WHERE length(name) <= 255 AND length(state) <= 2 AND regexp_full_match(quarters, $integer)
  AND figures[1] IS NOT NULL AND figures[2] IS NOT NULL AND (lacks_deviation OR figures[3] IS NOT NULL)
