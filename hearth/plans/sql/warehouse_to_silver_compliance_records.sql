WITH clean_compliance_records AS (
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
silver_compliance_records AS (SELECT certificate_ref, property_id, certificate_type, issued_date, expiry_date, inspector, outcome, 'snowflake:COMPLIANCE_DB' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM clean_compliance_records)
SELECT * FROM silver_compliance_records
