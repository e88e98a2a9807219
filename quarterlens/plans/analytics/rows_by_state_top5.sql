SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, uf) AS INTEGER) AS place, uf, count(*) AS row_count
FROM expenses JOIN operators USING (cnpj)
WHERE uf IS NOT NULL
GROUP BY uf
QUALIFY place <= 5
