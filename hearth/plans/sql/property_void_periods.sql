WITH silver_tenancy AS (
  SELECT tenancy_id, property_id, start_date, end_date FROM (
    SELECT * REPLACE (nullif(trim(tenancy_type, ' '), '') AS tenancy_type, nullif(trim(status, ' '), '') AS status),
      row_number() OVER (PARTITION BY tenancy_id ORDER BY updated_at DESC NULLS LAST, property_id DESC NULLS LAST, tenant_id DESC NULLS LAST, nullif(trim(tenancy_type, ' '), '') DESC NULLS LAST, nullif(trim(status, ' '), '') DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, weekly_rent DESC NULLS LAST) AS rn
    FROM tenancy_records WHERE start_date IS NOT NULL
  ) WHERE rn = 1 AND property_id IS NOT NULL
),
covered AS (
  SELECT DISTINCT property_id, CAST(unnest(range(start_date, least(coalesce(end_date, DATE '2025-01-06'), DATE '2025-01-06') + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM silver_tenancy WHERE start_date <= DATE '2025-01-06' AND (end_date IS NULL OR end_date >= start_date)
),
days AS (
  SELECT property_id, CAST(unnest(range(min(day), DATE '2025-01-07', INTERVAL 1 DAY)) AS DATE) AS day FROM covered GROUP BY property_id
),
empty AS (
  SELECT property_id, day, day - CAST(row_number() OVER (PARTITION BY property_id ORDER BY day) AS INTEGER) AS run
  FROM days ANTI JOIN covered USING (property_id, day)
)
SELECT property_id, min(day) AS void_from, max(day) AS void_to, CAST(count(*) AS INTEGER) AS void_days,
  max(day) = DATE '2025-01-06' AS still_void
FROM empty GROUP BY property_id, run
