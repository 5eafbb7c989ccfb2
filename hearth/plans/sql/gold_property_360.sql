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
clean_repair_history AS (
  SELECT
    nullif(trim(repair_ref, ' '), '') AS repair_ref,
    property_id,
    repair_date,
    nullif(trim(repair_type, ' '), '') AS repair_type,
    nullif(trim(trade, ' '), '') AS trade,
    contractor_id,
    cost,
    nullif(trim(priority, ' '), '') AS priority,
    nullif(trim(job_notes, ' '), '') AS job_notes
  FROM repair_history
),
silver_repair_history AS (
  SELECT repair_ref, property_id, repair_date, repair_type, trade, contractor_id, cost, priority, job_notes,
    CASE WHEN property_id IS NOT NULL THEN CAST(count(*) OVER (PARTITION BY property_id) AS BIGINT) END AS repair_count_lifetime,
    'snowflake:REPAIR_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at
  FROM clean_repair_history
),
repair_summary AS (
  SELECT property_id, CAST(count(*) AS BIGINT) AS repair_count_lifetime, max(repair_date) AS last_repair_date
  FROM silver_repair_history WHERE property_id IS NOT NULL GROUP BY property_id
),
clean_compliance_records AS (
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
items_occupancy AS (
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
)
SELECT p.property_id AS property_id, p.uprn AS uprn, p.address_line AS address_line, p.town AS town, p.postcode AS postcode, p.region AS region, p.property_type AS property_type, p.bedrooms AS bedrooms, p.available_units AS available_units, p.created_at AS created_at, p.updated_at AS updated_at, p.source_system AS source_system, p.silver_ingested_at AS silver_ingested_at,
  t.tenancy_id, t.tenant_id, t.tenancy_type, t.status, t.start_date, t.end_date, t.weekly_rent, t.updated_at AS t_updated_at,
  r.repair_count_lifetime, r.last_repair_date,
  c.certificate_ref, c.certificate_type, c.issued_date, c.expiry_date, c.inspector, c.outcome,
  o.as_of_date, o.occupied_units, o.available_units AS o_available_units,
  TIMESTAMP '2025-01-06 09:00:00' AS gold_refreshed_at
FROM silver_property_details p
LEFT JOIN latest_tenancy t ON p.property_id = t.property_id
LEFT JOIN repair_summary r ON p.property_id = r.property_id
LEFT JOIN silver_compliance_records c ON p.property_id = c.property_id
LEFT JOIN silver_occupancy o ON p.property_id = o.property_id
