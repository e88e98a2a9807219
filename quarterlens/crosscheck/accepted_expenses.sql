SELECT row_id, cnpj, razao_social, ano, trimestre, valor_despesas FROM ($checked_expenses) WHERE is_accepted
