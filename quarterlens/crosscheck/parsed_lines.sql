SELECT *, CAST(coalesce(balance, 0) AS DECIMAL(25, 2)) AS amount
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(pointed, $number) THEN TRY_CAST(pointed AS DECIMAL(20, 2)) END AS balance,
    CASE WHEN regexp_full_match(ungrouped, $number) THEN TRY_CAST(ungrouped AS DECIMAL(20, 2)) END AS grouped
  FROM (
    SELECT * REPLACE (trim(reg_ans, $blanks) AS reg_ans),
      translate(vl_saldo_final, 'R$' || $blanks, '') AS bare,
      replace(bare, ',', '.') AS pointed,
      CASE WHEN contains(bare, ',') THEN replace(replace(bare, '.', ''), ',', '.') ELSE bare END AS ungrouped
    FROM ledger_lines))
