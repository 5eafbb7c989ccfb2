WITH clean_financial_transactions AS (
  SELECT
    transaction_id,
    tenancy_id,
    nullif(trim(txn_type, ' '), '') AS txn_type,
    nullif(trim(status, ' '), '') AS status,
    amount,
    nullif(trim(currency, ' '), '') AS currency,
    posted_at
  FROM financial_transactions
),
silver_financial_transactions AS (SELECT transaction_id, tenancy_id, txn_type, status, amount, currency, posted_at, 'snowflake:FINANCE_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_financial_transactions WHERE status IN ('POSTED', 'SETTLED'))
SELECT DISTINCT ON (transaction_id) transaction_id, tenancy_id, txn_type, status, amount, currency, posted_at FROM silver_financial_transactions WHERE posted_at IS NOT NULL ORDER BY transaction_id
