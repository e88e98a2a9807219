WITH filed AS (
  SELECT DISTINCT cnpj, ano * 4 + trimestre - 1 AS q
  FROM expenses
  WHERE ano BETWEEN 2020 AND 2099 AND trimestre BETWEEN 1 AND 4),
expected AS (
  SELECT cnpj, newest, unnest(range(earliest, newest + 1)) AS q
  FROM (SELECT cnpj, min(q) AS earliest, (SELECT max(q) FROM filed) AS newest FROM filed GROUP BY cnpj))
SELECT cnpj, (min(q) // 4) || '-Q' || (min(q) % 4 + 1) AS from_period,
  (max(q) // 4) || '-Q' || (max(q) % 4 + 1) AS to_period,
  CAST(count(*) AS INTEGER) AS quarters_missing, max(q) < newest AS resumed
FROM (
  SELECT *, q - row_number() OVER (PARTITION BY cnpj ORDER BY q) AS run
  FROM expected ANTI JOIN filed USING (cnpj, q))
GROUP BY cnpj, run, newest
