SELECT *, row_number() OVER (ORDER BY quarters_above DESC, media_despesas DESC, cnpj, razao_social) AS place
FROM ($above_average_groups)
