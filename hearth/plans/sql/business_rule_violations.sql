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
SELECT 'end_after_start' AS rule_name, CAST(count(*) FILTER (WHERE NOT (end_date >= start_date)) AS BIGINT) AS violations FROM silver_tenancy_records
UNION ALL SELECT 'rent_positive', count(*) FILTER (WHERE NOT (weekly_rent > 0)) FROM silver_tenancy_records
UNION ALL SELECT 'known_status', count(*) FILTER (WHERE NOT (status IN ('PENDING','ACTIVE','NOTICE_GIVEN','ENDED'))) FROM silver_tenancy_records
UNION ALL SELECT 'ended_has_end', count(*) FILTER (WHERE NOT (status <> 'ENDED' OR end_date IS NOT NULL)) FROM silver_tenancy_records
