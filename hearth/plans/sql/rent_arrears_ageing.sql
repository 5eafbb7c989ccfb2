WITH booked AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, tenancy_id, trim(txn_type, ' ') AS txn_type, amount, posted_at
  FROM financial_transactions
  WHERE trim(status, ' ') IN ('POSTED', 'SETTLED') AND tenancy_id IS NOT NULL
    AND (posted_at IS NULL OR posted_at <= TIMESTAMP '2025-01-06 09:00:00')
),
owed AS (
  SELECT tenancy_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS balance,
    CAST(max(posted_at) FILTER (WHERE txn_type = 'PAYMENT') AS DATE) AS last_payment_date
  FROM booked GROUP BY tenancy_id HAVING sum(amount) > 0
),
aged AS (SELECT *, CAST(date_diff('day', last_payment_date, DATE '2025-01-06') AS INT) AS days_since_payment FROM owed)
SELECT *, CASE WHEN days_since_payment IS NULL THEN 'NO_PAYMENT' WHEN days_since_payment <= 30 THEN '0-30'
  WHEN days_since_payment <= 60 THEN '31-60' WHEN days_since_payment <= 90 THEN '61-90' ELSE 'OVER_90' END AS bucket
FROM aged
