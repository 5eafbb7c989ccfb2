SELECT 'tenant_change_requests' AS source, rows, null_key_rows, versioned_keys, exact_repeats,
  CAST(rows - null_key_rows - exact_repeats AS DOUBLE) / rows AS clean_ratio FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM tenant_change_requests) AS rows,
    (SELECT CAST(count(*) AS BIGINT) FROM tenant_change_requests WHERE change_request_id IS NULL) AS null_key_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT change_request_id FROM (SELECT DISTINCT * FROM tenant_change_requests) WHERE NOT (change_request_id IS NULL) GROUP BY change_request_id HAVING count(*) > 1)) AS versioned_keys,
    (SELECT CAST(count(*) AS BIGINT) FROM tenant_change_requests) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT change_request_id, property_id, tenant_id, request_type, requested_at, description, status, ingested_at, landing_date FROM tenant_change_requests)) AS exact_repeats
)
UNION ALL
SELECT 'document_uploads' AS source, rows, null_key_rows, versioned_keys, exact_repeats,
  CAST(rows - null_key_rows - exact_repeats AS DOUBLE) / rows AS clean_ratio FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM document_uploads) AS rows,
    (SELECT CAST(count(*) AS BIGINT) FROM document_uploads WHERE document_id IS NULL) AS null_key_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT document_id FROM (SELECT DISTINCT * FROM document_uploads) WHERE NOT (document_id IS NULL) GROUP BY document_id HAVING count(*) > 1)) AS versioned_keys,
    (SELECT CAST(count(*) AS BIGINT) FROM document_uploads) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT document_id, tenant_id, doc_type, file_name, size_bytes, uploaded_at, content_hash, ingested_at, landing_date FROM document_uploads)) AS exact_repeats
)
UNION ALL
SELECT 'property_updates' AS source, rows, null_key_rows, versioned_keys, exact_repeats,
  CAST(rows - null_key_rows - exact_repeats AS DOUBLE) / rows AS clean_ratio FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM property_updates) AS rows,
    (SELECT CAST(count(*) AS BIGINT) FROM property_updates WHERE property_id IS NULL OR update_ts IS NULL) AS null_key_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT property_id, update_ts FROM (SELECT DISTINCT * FROM property_updates) WHERE NOT (property_id IS NULL OR update_ts IS NULL) GROUP BY property_id, update_ts HAVING count(*) > 1)) AS versioned_keys,
    (SELECT CAST(count(*) AS BIGINT) FROM property_updates) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT property_id, update_ts, address_line, postcode, property_type, bedrooms, available_units, letting_status, ingested_at, landing_date FROM property_updates)) AS exact_repeats
)
UNION ALL
SELECT 'operational_history' AS source, rows, null_key_rows, versioned_keys, exact_repeats,
  CAST(rows - null_key_rows - exact_repeats AS DOUBLE) / rows AS clean_ratio FROM (
  SELECT (SELECT CAST(count(*) AS BIGINT) FROM operational_history) AS rows,
    (SELECT CAST(count(*) AS BIGINT) FROM operational_history WHERE event_id IS NULL) AS null_key_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM operational_history) WHERE NOT (event_id IS NULL) GROUP BY event_id HAVING count(*) > 1)) AS versioned_keys,
    (SELECT CAST(count(*) AS BIGINT) FROM operational_history) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT event_id, property_id, event_type, event_ts, actor, details, ingested_at, landing_date FROM operational_history)) AS exact_repeats
)
