SELECT transaction_id, tenancy_id, txn_type, status, amount, currency, posted_at, DATE '2025-01-06' AS load_date FROM financial_transactions
