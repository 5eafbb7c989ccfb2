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
start_table AS (
  SELECT property_id, address_line, postcode, property_type, bedrooms, available_units, TIMESTAMP '2021-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY updated_at DESC NULLS LAST, uprn DESC NULLS LAST, address_line DESC NULLS LAST, town DESC NULLS LAST, postcode DESC NULLS LAST, region DESC NULLS LAST, property_type DESC NULLS LAST, bedrooms DESC NULLS LAST, available_units DESC NULLS LAST, created_at DESC NULLS LAST, source_system DESC, silver_ingested_at DESC) AS rn
    FROM silver_property_details WHERE property_id IS NOT NULL
  ) WHERE rn = 1
),
clean_property_updates AS (
  SELECT
    property_id,
    update_ts,
    nullif(trim(address_line, ' '), '') AS address_line,
    nullif(trim(postcode, ' '), '') AS postcode,
    nullif(trim(property_type, ' '), '') AS property_type,
    bedrooms,
    available_units,
    nullif(trim(letting_status, ' '), '') AS letting_status,
    ingested_at,
    landing_date
  FROM property_updates
),
silver_property_updates AS (
  SELECT property_id, update_ts, address_line, postcode, property_type, bedrooms, available_units, letting_status, ingested_at, landing_date, 'adls' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id, update_ts ORDER BY ingested_at DESC NULLS LAST, address_line DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST, bedrooms DESC NULLS LAST, available_units DESC NULLS LAST, letting_status DESC NULLS LAST, landing_date DESC NULLS LAST) AS rn
    FROM clean_property_updates WHERE property_id IS NOT NULL AND update_ts IS NOT NULL
  ) WHERE rn = 1
),
batch AS (
  SELECT property_id, address_line, postcode, property_type, bedrooms, available_units, update_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY update_ts DESC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
    FROM silver_property_updates
  ) WHERE rn = 1
),
changed AS (
  SELECT b.* FROM batch b JOIN start_table s ON b.property_id = s.property_id WHERE b.address_line IS DISTINCT FROM s.address_line OR b.postcode IS DISTINCT FROM s.postcode OR b.property_type IS DISTINCT FROM s.property_type OR b.bedrooms IS DISTINCT FROM s.bedrooms OR b.available_units IS DISTINCT FROM s.available_units
)
SELECT * FROM changed
