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
)
SELECT tenancy_id, md5(concat_ws('|', CASE WHEN property_id IS NULL THEN '~' ELSE length(CAST(property_id AS VARCHAR)) || ':' || CAST(property_id AS VARCHAR) END, CASE WHEN tenant_id IS NULL THEN '~' ELSE length(CAST(tenant_id AS VARCHAR)) || ':' || CAST(tenant_id AS VARCHAR) END, CASE WHEN start_date IS NULL THEN '~' ELSE length(CAST(start_date AS VARCHAR)) || ':' || CAST(start_date AS VARCHAR) END, CASE WHEN end_date IS NULL THEN '~' ELSE length(CAST(end_date AS VARCHAR)) || ':' || CAST(end_date AS VARCHAR) END)) AS fingerprint FROM silver_tenancy_records
