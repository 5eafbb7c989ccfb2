SELECT transaction_id, tenancy_id, txn_type, status, amount, currency, posted_at FROM financial_transactions
