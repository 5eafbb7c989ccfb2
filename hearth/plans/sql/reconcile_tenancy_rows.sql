WITH clean_tenancy_records AS (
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
silver_tenancy_records AS (
  SELECT tenancy_id, property_id, tenant_id, tenancy_type, status, start_date, end_date, weekly_rent, updated_at, 'snowflake:TENANCY_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tenancy_id ORDER BY updated_at DESC NULLS LAST, property_id DESC NULLS LAST, tenant_id DESC NULLS LAST, tenancy_type DESC NULLS LAST, status DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST, weekly_rent DESC NULLS LAST) AS rn
    FROM clean_tenancy_records WHERE start_date IS NOT NULL
  ) WHERE rn = 1
),
legacy AS (
  SELECT DISTINCT tenancy_id, property_id, tenant_id, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
    weekly_rent, ingested_at, landing_date
  FROM tenancy_landing WHERE tenancy_id IS NOT NULL
),
sk AS (SELECT tenancy_id, count(*) AS n, min(property_id) AS property_id, min(tenant_id) AS tenant_id, min(start_date) AS start_date, min(end_date) AS end_date FROM legacy GROUP BY tenancy_id),
classified AS (
  SELECT coalesce(s.tenancy_id, t.tenancy_id) AS tenancy_id,
    CASE WHEN s.n >= 2 THEN 'DUPLICATE_KEY'
      WHEN s.tenancy_id IS NULL THEN 'MISSING_IN_SOURCE'
      WHEN t.tenancy_id IS NULL THEN 'MISSING_IN_TARGET'
      WHEN s.property_id IS DISTINCT FROM t.property_id OR s.tenant_id IS DISTINCT FROM t.tenant_id OR s.start_date IS DISTINCT FROM t.start_date OR s.end_date IS DISTINCT FROM t.end_date THEN 'HASH_MISMATCH' ELSE 'MATCHED' END AS defect_type
  FROM sk s FULL JOIN silver_tenancy_records t ON s.tenancy_id = t.tenancy_id
)
SELECT tenancy_id, defect_type FROM classified WHERE defect_type <> 'MATCHED'
