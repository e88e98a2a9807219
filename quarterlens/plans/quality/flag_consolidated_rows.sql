SELECT row_id, digits AS cnpj_digits, cnpj_valid, is_positive, is_zero, is_negative, name_valid, row_valid
FROM ($flagged_rows)
