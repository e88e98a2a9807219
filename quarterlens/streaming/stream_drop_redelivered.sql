SELECT DISTINCT line_id, source_file, ano, trimestre, reg_ans, cd_conta_contabil, vl_saldo_final
FROM ledger_lines
