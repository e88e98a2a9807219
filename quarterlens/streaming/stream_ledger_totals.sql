SELECT reg_ans, ano, trimestre, CAST(sum(amount) AS DECIMAL(25, 2)) AS valor_despesas,
  count(*) AS line_count, max(received_at) AS last_received
FROM ($expense_lines)
GROUP BY reg_ans, ano, trimestre
