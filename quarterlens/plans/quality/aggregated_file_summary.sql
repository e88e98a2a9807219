WITH usable AS (
  SELECT row_id, razao_social, uf, TRY_CAST(trim(total_despesas, $blanks) AS DOUBLE) AS figure
  FROM aggregated_rows
  WHERE razao_social IS NOT NULL AND uf IS NOT NULL
    AND regexp_full_match(trim(total_despesas, $blanks), $number))
SELECT 'summary' AS panel, 1 AS place, CAST(NULL AS VARCHAR) AS razao_social, CAST(NULL AS VARCHAR) AS uf,
  count(*) AS row_count, count(DISTINCT usable.uf) AS state_count, sum(figure) AS total, avg(figure) AS mean
FROM usable
UNION ALL
SELECT 'operator', CAST(row_number() OVER (ORDER BY figure DESC, row_id) AS INTEGER) AS place,
  razao_social, uf, NULL, NULL, figure, NULL
FROM usable QUALIFY place <= 5
UNION ALL
SELECT 'state', CAST(row_number() OVER (ORDER BY sum(figure) DESC, uf) AS INTEGER) AS place,
  NULL, uf, NULL, NULL, sum(figure), NULL
FROM usable GROUP BY uf QUALIFY place <= 5
