SELECT count(*) AS total_rows,
  count(*) FILTER (cnpj_valid) AS valid_ids,
  count(*) FILTER (NOT cnpj_valid) AS invalid_ids,
  count(*) FILTER (is_negative) AS negative_values,
  count(*) FILTER (is_zero) AS zero_values,
  count(*) FILTER (NOT name_valid) AS blank_names,
  count(*) FILTER (row_valid) AS valid_rows
FROM ($flagged_rows)
