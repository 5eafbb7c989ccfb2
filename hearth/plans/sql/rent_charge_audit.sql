WITH clean AS (
  SELECT
    tenancy_id,
    property_id,
    tenant_id,
    nullif(trim(tenancy_type, ' '), '') AS tenancy_type,
    nullif(trim(status, ' '), '') AS status,
    start_date,
    end_date,
    weekly_rent,
    updated_at
  FROM tenancy_records
),
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tenancy_id, updated_at ORDER BY property_id DESC NULLS LAST, tenant_id DESC NULLS LAST, tenancy_type DESC NULLS LAST, status DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, weekly_rent DESC NULLS LAST) AS rn
    FROM clean WHERE updated_at IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (row_number() OVER w = 1) OR status IS DISTINCT FROM lag(status) OVER w
    OR weekly_rent IS DISTINCT FROM lag(weekly_rent) OVER w AS changed
  FROM versions WINDOW w AS (PARTITION BY tenancy_id ORDER BY updated_at)
),
history AS (
  SELECT tenancy_id, weekly_rent, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY tenancy_id ORDER BY updated_at) AS valid_to
  FROM flagged WHERE changed
),
charges AS (
  SELECT DISTINCT ON (transaction_id) transaction_id, tenancy_id, posted_at, amount FROM financial_transactions
  WHERE trim(status, ' ') IN ('POSTED', 'SETTLED') AND trim(txn_type, ' ') = 'RENT_CHARGE'
)
SELECT transaction_id, c.tenancy_id, posted_at, amount, weekly_rent AS rent_due,
  CAST(amount - weekly_rent AS DECIMAL(19, 2)) AS difference
FROM charges c LEFT JOIN history h
  ON c.tenancy_id = h.tenancy_id AND valid_from <= posted_at AND (valid_to > posted_at OR valid_to IS NULL)
