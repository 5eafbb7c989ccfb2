WITH clean_property_updates AS (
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
)
SELECT * FROM silver_property_updates
