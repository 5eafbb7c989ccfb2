WITH items_occupancy AS (
  SELECT page, CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
  FROM api_pages WHERE endpoint = 'occupancy'
),
occ_occupancy AS (
  SELECT page, CAST(i AS INTEGER) AS position, json_extract(items, '$[' || (i - 1) || ']') AS item
  FROM items_occupancy, range(CAST(1 AS BIGINT), CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) AS r(i)
),
records_occupancy AS (
  SELECT page, position,
    CASE WHEN try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9)) AS BIGINT) END AS property_id,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.as_of_date'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(json_extract_string(item, '$.as_of_date'), '%Y-%m-%d') AS DATE) END AS as_of_date,
    CASE WHEN try_cast(json_extract_string(item, '$.occupied_units') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.occupied_units') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.occupied_units') AS DECIMAL(38,9)) AS INTEGER) END AS occupied_units,
    CASE WHEN try_cast(json_extract_string(item, '$.available_units') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.available_units') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.available_units') AS DECIMAL(38,9)) AS INTEGER) END AS available_units
  FROM occ_occupancy
),
silver_occupancy AS (
  SELECT property_id, as_of_date, occupied_units, available_units, 'webapi:occupancy' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id, as_of_date ORDER BY page DESC, position DESC) AS rn FROM records_occupancy
  ) WHERE rn = 1
),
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
),
sums AS (
  SELECT r.region, CAST(date_trunc('month', o.as_of_date) AS DATE) AS month,
    CAST(sum(o.occupied_units) AS BIGINT) AS occupied, CAST(sum(o.available_units) AS BIGINT) AS available
  FROM silver_occupancy o LEFT JOIN region_of r ON o.property_id = r.property_id
  GROUP BY 1, 2
)
SELECT region, month, occupied, available,
  CASE WHEN available <> 0 THEN CAST(occupied AS DOUBLE) / CAST(available AS DOUBLE) END AS occupancy_rate
FROM sums
