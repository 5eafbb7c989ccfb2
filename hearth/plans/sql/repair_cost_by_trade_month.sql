WITH clean_repair_history AS (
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
)
SELECT trade, CAST(date_trunc('month', repair_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS repairs,
  CAST(count(cost) AS BIGINT) AS costed, CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost
FROM silver_repair_history GROUP BY 1, 2
