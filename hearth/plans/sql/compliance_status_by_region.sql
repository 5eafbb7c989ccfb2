WITH clean_compliance_records AS (
  SELECT
    nullif(trim(certificate_ref, ' '), '') AS certificate_ref,
    property_id,
    nullif(trim(certificate_type, ' '), '') AS certificate_type,
    issued_date,
    expiry_date,
    nullif(trim(inspector, ' '), '') AS inspector,
    nullif(trim(outcome, ' '), '') AS outcome
  FROM compliance_records
),
silver_compliance_records AS (SELECT certificate_ref, property_id, certificate_type, issued_date, expiry_date, inspector, outcome, 'snowflake:COMPLIANCE_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_compliance_records),
clean_property_details AS (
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
)
SELECT r.region, CASE WHEN c.expiry_date < DATE '2025-01-06' THEN 'EXPIRED'
    WHEN date_diff('day', DATE '2025-01-06', c.expiry_date) <= 30 THEN 'EXPIRING_SOON' ELSE 'VALID' END AS compliance_status, CAST(count(*) AS BIGINT) AS certificates
FROM silver_compliance_records c LEFT JOIN region_of r ON c.property_id = r.property_id
GROUP BY 1, 2
