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
silver_property_details AS (SELECT property_id, uprn, address_line, town, postcode, region, property_type, bedrooms, available_units, created_at, updated_at, 'snowflake:PROPERTY_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_property_details)
SELECT 'nulls.property_id' AS rule, CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) AS failures FROM silver_property_details
UNION ALL SELECT 'nulls.region', count(*) FILTER (WHERE region IS NULL) FROM silver_property_details
UNION ALL SELECT 'nulls.postcode', count(*) FILTER (WHERE postcode IS NULL) FROM silver_property_details
UNION ALL SELECT 'dupes.property_id', count(*) FROM (SELECT property_id FROM silver_property_details GROUP BY property_id HAVING count(*) > 1)
UNION ALL SELECT 'dupes.uprn', count(*) FROM (SELECT uprn FROM silver_property_details GROUP BY uprn HAVING count(*) > 1)
UNION ALL SELECT 'range.bedrooms', count(*) FILTER (WHERE bedrooms NOT BETWEEN 0 AND 10) FROM silver_property_details
UNION ALL SELECT 'range.available_units', count(*) FILTER (WHERE available_units NOT BETWEEN 1 AND 20) FROM silver_property_details
