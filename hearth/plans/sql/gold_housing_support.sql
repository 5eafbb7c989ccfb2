WITH items_tenants AS (
  SELECT page, CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
  FROM api_pages WHERE endpoint = 'tenants'
),
occ_tenants AS (
  SELECT page, CAST(i AS INTEGER) AS position, json_extract(items, '$[' || (i - 1) || ']') AS item
  FROM items_tenants, range(CAST(1 AS BIGINT), CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) AS r(i)
),
records_tenants AS (
  SELECT page, position,
    CASE WHEN try_cast(json_extract_string(item, '$.tenant_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.tenant_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.tenant_id') AS DECIMAL(38,9)) AS BIGINT) END AS tenant_id,
    json_extract_string(item, '$.full_name') AS full_name,
    json_extract_string(item, '$.email') AS email,
    json_extract_string(item, '$.region') AS region,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.date_of_birth'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(json_extract_string(item, '$.date_of_birth'), '%Y-%m-%d') AS DATE) END AS date_of_birth,
    CASE json_extract_string(item, '$.vulnerable') WHEN 'true' THEN true WHEN 'false' THEN false END AS vulnerable,
    timezone('UTC', try_cast(json_extract_string(item, '$.updated_at') AS TIMESTAMPTZ)) AS updated_at
  FROM occ_tenants
),
silver_tenants AS (
  SELECT tenant_id, full_name, email, region, date_of_birth, vulnerable, updated_at, 'webapi:tenants' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY page DESC, position DESC) AS rn FROM records_tenants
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
),
clean_document_uploads AS (
  SELECT
    document_id,
    tenant_id,
    nullif(trim(doc_type, ' '), '') AS doc_type,
    nullif(trim(file_name, ' '), '') AS file_name,
    size_bytes,
    uploaded_at,
    nullif(trim(content_hash, ' '), '') AS content_hash,
    ingested_at,
    landing_date
  FROM document_uploads
),
silver_document_uploads AS (
  SELECT document_id, tenant_id, doc_type, file_name, size_bytes, uploaded_at, content_hash, ingested_at, landing_date, 'adls' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY ingested_at DESC NULLS LAST, tenant_id DESC NULLS LAST, doc_type DESC NULLS LAST, file_name DESC NULLS LAST, size_bytes DESC NULLS LAST, uploaded_at DESC NULLS LAST, content_hash DESC NULLS LAST, landing_date DESC NULLS LAST) AS rn
    FROM clean_document_uploads WHERE document_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.tenant_id, s.full_name, s.email, s.region, s.date_of_birth, s.vulnerable, s.updated_at, s.source_system, s.silver_ingested_at,
  t.tenancy_id, t.property_id, t.tenancy_type, t.status, t.start_date, t.end_date, t.weekly_rent, t.updated_at AS tr_updated_at,
  o.as_of_date, o.occupied_units, o.available_units,
  d.document_id, d.doc_type, d.file_name, d.size_bytes, d.uploaded_at, d.content_hash, d.ingested_at, d.landing_date,
  TIMESTAMP '2025-01-06 09:00:00' AS gold_refreshed_at
FROM silver_tenants s
LEFT JOIN latest_tenancy t ON s.tenant_id = t.tenant_id
LEFT JOIN silver_occupancy o ON t.property_id = o.property_id
LEFT JOIN silver_document_uploads d ON s.tenant_id = d.tenant_id
