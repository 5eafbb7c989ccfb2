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
SELECT tenancy_id, CAST(count(*) AS BIGINT) AS transactions,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS charges,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS payments,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS balance
FROM silver_financial_transactions GROUP BY tenancy_id
