SELECT 'tenant_change_requests' AS source, CAST(count(*) AS BIGINT) AS rows, max(landing_date) AS last_landing_date, max(ingested_at) AS last_ingested_at, CAST(date_diff('day', max(landing_date), DATE '2025-01-06') AS INTEGER) AS days_since_last_landing FROM tenant_change_requests
UNION ALL
SELECT 'document_uploads' AS source, CAST(count(*) AS BIGINT) AS rows, max(landing_date) AS last_landing_date, max(ingested_at) AS last_ingested_at, CAST(date_diff('day', max(landing_date), DATE '2025-01-06') AS INTEGER) AS days_since_last_landing FROM document_uploads
UNION ALL
SELECT 'property_updates' AS source, CAST(count(*) AS BIGINT) AS rows, max(landing_date) AS last_landing_date, max(ingested_at) AS last_ingested_at, CAST(date_diff('day', max(landing_date), DATE '2025-01-06') AS INTEGER) AS days_since_last_landing FROM property_updates
UNION ALL
SELECT 'operational_history' AS source, CAST(count(*) AS BIGINT) AS rows, max(landing_date) AS last_landing_date, max(ingested_at) AS last_ingested_at, CAST(date_diff('day', max(landing_date), DATE '2025-01-06') AS INTEGER) AS days_since_last_landing FROM operational_history
