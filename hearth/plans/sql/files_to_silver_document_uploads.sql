WITH clean_document_uploads AS (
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
SELECT * FROM silver_document_uploads
