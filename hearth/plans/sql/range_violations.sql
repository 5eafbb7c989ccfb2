SELECT 'range.amount' AS rule, CAST(count(amount) AS BIGINT) AS checked, CAST(count(*) FILTER (WHERE amount NOT BETWEEN -5000.00 AND 5000.00) AS BIGINT) AS violations FROM financial_transactions
UNION ALL
SELECT 'range.cost', count(cost), count(*) FILTER (WHERE cost NOT BETWEEN 0.00 AND 20000.00) FROM repair_history
