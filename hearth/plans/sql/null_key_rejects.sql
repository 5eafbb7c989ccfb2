SELECT 'tenant_change_requests' AS source, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) FILTER (WHERE change_request_id IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT (change_request_id IS NULL)) AS BIGINT) AS rows_kept FROM tenant_change_requests
UNION ALL
SELECT 'document_uploads' AS source, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) FILTER (WHERE document_id IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT (document_id IS NULL)) AS BIGINT) AS rows_kept FROM document_uploads
UNION ALL
SELECT 'property_updates' AS source, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) FILTER (WHERE property_id IS NULL OR update_ts IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT (property_id IS NULL OR update_ts IS NULL)) AS BIGINT) AS rows_kept FROM property_updates
UNION ALL
SELECT 'operational_history' AS source, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) FILTER (WHERE NOT (event_id IS NULL)) AS BIGINT) AS rows_kept FROM operational_history
