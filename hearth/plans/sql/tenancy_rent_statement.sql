WITH booked AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, tenancy_id, nullif(trim(txn_type, ' '), '') AS txn_type, amount, posted_at
  FROM financial_transactions WHERE trim(status, ' ') IN ('POSTED', 'SETTLED')
)
SELECT tenancy_id, row_number() OVER w AS entry_no, transaction_id, posted_at, txn_type, amount,
  CAST(coalesce(sum(amount) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS DECIMAL(28, 2)) AS balance_after
FROM booked WINDOW w AS (PARTITION BY tenancy_id ORDER BY posted_at NULLS FIRST, transaction_id)
