SELECT 'repair_ref' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows FROM (SELECT repair_ref, count(*) AS n FROM repair_history GROUP BY repair_ref)
UNION ALL
SELECT 'property_id' AS column_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_values, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows FROM (SELECT property_id, count(*) AS n FROM repair_history GROUP BY property_id)
