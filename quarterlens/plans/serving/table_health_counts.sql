SELECT 'operators' AS table_name, count(*) AS row_count, 'healthy' AS status FROM operators
UNION ALL SELECT 'expenses', count(*), 'healthy' FROM expenses
UNION ALL SELECT 'expense_totals', count(*), 'healthy' FROM expense_totals
