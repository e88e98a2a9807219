SELECT * EXCLUDE (last_row_id) FROM ($merged_operators)
