WITH items_maintenance_requests AS (
  SELECT page, CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
  FROM api_pages WHERE endpoint = 'maintenance_requests'
),
occ_maintenance_requests AS (
  SELECT page, CAST(i AS INTEGER) AS position, json_extract(items, '$[' || (i - 1) || ']') AS item
  FROM items_maintenance_requests, range(CAST(1 AS BIGINT), CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) AS r(i)
),
records_maintenance_requests AS (
  SELECT page, position,
    CASE WHEN try_cast(json_extract_string(item, '$.request_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.request_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.request_id') AS DECIMAL(38,9)) AS BIGINT) END AS request_id,
    CASE WHEN try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9)) AS BIGINT) END AS property_id,
    CASE WHEN try_cast(json_extract_string(item, '$.contractor_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.contractor_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.contractor_id') AS DECIMAL(38,9)) AS BIGINT) END AS contractor_id,
    json_extract_string(item, '$.priority') AS priority,
    timezone('UTC', try_cast(json_extract_string(item, '$.raised_at') AS TIMESTAMPTZ)) AS raised_at,
    timezone('UTC', try_cast(json_extract_string(item, '$.due_date') AS TIMESTAMPTZ)) AS due_date,
    json_extract_string(item, '$.status') AS status,
    json_extract_string(item, '$.description') AS description
  FROM occ_maintenance_requests
),
silver_maintenance_requests AS (
  SELECT request_id, property_id, contractor_id, priority, raised_at, due_date, status, description, 'webapi:maintenance_requests' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page DESC, position DESC) AS rn FROM records_maintenance_requests
  ) WHERE rn = 1
),
items_contractor_status AS (
  SELECT page, CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
  FROM api_pages WHERE endpoint = 'contractor_status'
),
occ_contractor_status AS (
  SELECT page, CAST(i AS INTEGER) AS position, json_extract(items, '$[' || (i - 1) || ']') AS item
  FROM items_contractor_status, range(CAST(1 AS BIGINT), CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) AS r(i)
),
records_contractor_status AS (
  SELECT page, position,
    CASE WHEN try_cast(json_extract_string(item, '$.contractor_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.contractor_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.contractor_id') AS DECIMAL(38,9)) AS BIGINT) END AS contractor_id,
    json_extract_string(item, '$.status') AS status,
    try_cast(json_extract_string(item, '$.rating') AS DOUBLE) AS rating,
    timezone('UTC', try_cast(json_extract_string(item, '$.updated_at') AS TIMESTAMPTZ)) AS updated_at
  FROM occ_contractor_status
),
silver_contractor_status AS (
  SELECT contractor_id, status, rating, updated_at, 'webapi:contractor_status' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY contractor_id ORDER BY page DESC, position DESC) AS rn FROM records_contractor_status
  ) WHERE rn = 1
),
clean_contractor_info AS (
  SELECT
    contractor_id,
    nullif(trim(contractor_name, ' '), '') AS contractor_name,
    nullif(trim(trade, ' '), '') AS trade,
    nullif(trim(email, ' '), '') AS email,
    nullif(trim(phone, ' '), '') AS phone,
    nullif(trim(region, ' '), '') AS region,
    updated_at
  FROM contractor_info
),
silver_contractor_info AS (SELECT contractor_id, contractor_name, trade, email, phone, region, updated_at, 'snowflake:CONTRACTOR_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_contractor_info),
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
silver_property_details AS (SELECT property_id, uprn, address_line, town, postcode, region, property_type, bedrooms, available_units, created_at, updated_at, 'snowflake:PROPERTY_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_property_details)
SELECT m.request_id, m.property_id, m.contractor_id, m.priority, m.raised_at, m.due_date, m.status, m.description,
  m.source_system, m.silver_ingested_at,
  cs.status AS cs_status, cs.rating, cs.updated_at AS cs_updated_at,
  ci.contractor_name, ci.trade, ci.email, ci.phone, ci.region AS contractor_region, ci.updated_at AS ci_updated_at,
  p.uprn, p.address_line, p.town, p.postcode, p.region, p.property_type, p.bedrooms, p.available_units, p.created_at,
  p.updated_at AS p_updated_at,
  CASE WHEN m.due_date < TIMESTAMP '2025-01-06 09:00:00' THEN 'BREACHED' ELSE 'OK' END AS sla_status,
  TIMESTAMP '2025-01-06 09:00:00' AS gold_refreshed_at
FROM silver_maintenance_requests m
LEFT JOIN silver_contractor_status cs ON m.contractor_id = cs.contractor_id
LEFT JOIN silver_contractor_info ci ON m.contractor_id = ci.contractor_id
LEFT JOIN silver_property_details p ON m.property_id = p.property_id
