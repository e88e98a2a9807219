SELECT * EXCLUDE (digits),
  $digits_are_valid AS cnpj_valid,
  count(DISTINCT razao_social) OVER (PARTITION BY cnpj) > 1 AS many_names,
  valor_despesas = 0 AS is_zero,
  valor_despesas < 0 AS is_negative
FROM (SELECT *, cnpj AS digits FROM ($ledger_sums))
