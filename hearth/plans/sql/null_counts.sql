SELECT 'repair_ref' AS column_name, CAST(count(*) FILTER (WHERE repair_ref IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'property_id' AS column_name, CAST(count(*) FILTER (WHERE property_id IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'repair_date' AS column_name, CAST(count(*) FILTER (WHERE repair_date IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'repair_type' AS column_name, CAST(count(*) FILTER (WHERE repair_type IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'trade' AS column_name, CAST(count(*) FILTER (WHERE trade IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'contractor_id' AS column_name, CAST(count(*) FILTER (WHERE contractor_id IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'cost' AS column_name, CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'priority' AS column_name, CAST(count(*) FILTER (WHERE priority IS NULL) AS BIGINT) AS nulls FROM repair_history
UNION ALL
SELECT 'job_notes' AS column_name, CAST(count(*) FILTER (WHERE job_notes IS NULL) AS BIGINT) AS nulls FROM repair_history
