WITH clean_property_details AS (
  SELECT
    property_id,
    nullif(trim(uprn, ' '), '') AS uprn,
    nullif(trim(address_line, ' '), '') AS address_line,
    nullif(trim(town, ' '), '') AS town,
    nullif(trim(postcode, ' '), '') AS postcode,
    nullif(trim(region, ' '), '') AS region,
    nullif(trim(property_type, ' '), '') AS property_type,
    bedrooms,
    available_units,
    created_at,
    updated_at
  FROM property_details
),
silver_property_details AS (SELECT property_id, uprn, address_line, town, postcode, region, property_type, bedrooms, available_units, created_at, updated_at, 'snowflake:PROPERTY_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_property_details),
region_of AS (
  SELECT property_id, region FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY updated_at DESC NULLS LAST, uprn DESC NULLS LAST, address_line DESC NULLS LAST, town DESC NULLS LAST, postcode DESC NULLS LAST, region DESC NULLS LAST, property_type DESC NULLS LAST, bedrooms DESC NULLS LAST, available_units DESC NULLS LAST, created_at DESC NULLS LAST, source_system DESC, silver_ingested_at DESC) AS rn
    FROM silver_property_details WHERE property_id IS NOT NULL
  ) WHERE rn = 1
),
clean_tenancy_records AS (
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
latest_tenancy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY updated_at DESC NULLS LAST, tenancy_id DESC) AS rn
    FROM silver_tenancy_records WHERE property_id IS NOT NULL
  ) WHERE rn = 1
),
last_end AS (SELECT property_id, max(end_date) AS last_end_date FROM silver_tenancy_records GROUP BY property_id)
SELECT p.property_id, p.region, e.last_end_date
FROM region_of p
LEFT JOIN latest_tenancy t ON p.property_id = t.property_id
LEFT JOIN last_end e ON p.property_id = e.property_id
WHERE NOT coalesce(t.status <> 'ENDED' AND (t.end_date IS NULL OR t.end_date >= DATE '2025-01-06'), false)
