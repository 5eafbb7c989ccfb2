WITH clean_tenancy_records AS (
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
src AS (SELECT year(CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) AS start_year, CAST(count(*) AS BIGINT) AS n FROM tenancy_landing GROUP BY 1),
tgt AS (SELECT year(start_date) AS start_year, CAST(count(*) AS BIGINT) AS n FROM silver_tenancy_records GROUP BY 1)
SELECT CAST(coalesce(s.start_year, t.start_year) AS INTEGER) AS start_year, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
  coalesce(s.n, 0) - coalesce(t.n, 0) AS difference
FROM src s FULL JOIN tgt t ON s.start_year IS NOT DISTINCT FROM t.start_year
