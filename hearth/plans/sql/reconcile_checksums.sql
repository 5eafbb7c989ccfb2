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
legacy AS (
  SELECT DISTINCT tenancy_id, property_id, tenant_id, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
    weekly_rent, ingested_at, landing_date
  FROM tenancy_landing WHERE tenancy_id IS NOT NULL
),
s AS (SELECT CAST(year(start_date) AS INTEGER) AS start_year, tenancy_id, property_id, tenant_id, start_date, end_date FROM legacy),
t AS (SELECT CAST(year(start_date) AS INTEGER) AS start_year, tenancy_id, property_id, tenant_id, start_date, end_date FROM silver_tenancy_records),
sh AS (SELECT start_year, tenancy_id, property_id, tenant_id, start_date, end_date, count(*) AS n FROM s GROUP BY ALL),
th AS (SELECT start_year, tenancy_id, property_id, tenant_id, start_date, end_date, count(*) AS n FROM t GROUP BY ALL),
j AS (
  SELECT coalesce(sh.start_year, th.start_year) AS start_year, coalesce(sh.n, 0) AS sn, coalesce(th.n, 0) AS tn,
    CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN coalesce(sh.tenancy_id, th.tenancy_id) IS NULL THEN '~' ELSE length(CAST(coalesce(sh.tenancy_id, th.tenancy_id) AS VARCHAR)) || ':' || CAST(coalesce(sh.tenancy_id, th.tenancy_id) AS VARCHAR) END, CASE WHEN coalesce(sh.property_id, th.property_id) IS NULL THEN '~' ELSE length(CAST(coalesce(sh.property_id, th.property_id) AS VARCHAR)) || ':' || CAST(coalesce(sh.property_id, th.property_id) AS VARCHAR) END, CASE WHEN coalesce(sh.tenant_id, th.tenant_id) IS NULL THEN '~' ELSE length(CAST(coalesce(sh.tenant_id, th.tenant_id) AS VARCHAR)) || ':' || CAST(coalesce(sh.tenant_id, th.tenant_id) AS VARCHAR) END, CASE WHEN coalesce(sh.start_date, th.start_date) IS NULL THEN '~' ELSE length(CAST(coalesce(sh.start_date, th.start_date) AS VARCHAR)) || ':' || CAST(coalesce(sh.start_date, th.start_date) AS VARCHAR) END, CASE WHEN coalesce(sh.end_date, th.end_date) IS NULL THEN '~' ELSE length(CAST(coalesce(sh.end_date, th.end_date) AS VARCHAR)) || ':' || CAST(coalesce(sh.end_date, th.end_date) AS VARCHAR) END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0)) AS h
  FROM sh FULL JOIN th ON sh.start_year IS NOT DISTINCT FROM th.start_year AND sh.tenancy_id IS NOT DISTINCT FROM th.tenancy_id AND sh.property_id IS NOT DISTINCT FROM th.property_id AND sh.tenant_id IS NOT DISTINCT FROM th.tenant_id AND sh.start_date IS NOT DISTINCT FROM th.start_date AND sh.end_date IS NOT DISTINCT FROM th.end_date
)
SELECT start_year, CAST(sum(sn) AS BIGINT) AS source_rows, CAST(sum(tn) AS BIGINT) AS target_rows,
  CAST(sum(h * sn) AS DECIMAL(38,0)) AS source_checksum, CAST(sum(h * tn) AS DECIMAL(38,0)) AS target_checksum,
  bool_and(sn = tn) AS matches
FROM j GROUP BY start_year
