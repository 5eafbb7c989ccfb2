SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows FROM financial_transactions GROUP BY transaction_id HAVING count(*) > 1
