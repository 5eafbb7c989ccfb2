SELECT 'property_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE property_id IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'uprn' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE uprn IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'address_line' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE address_line IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'town' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE town IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'postcode' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE postcode IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'region' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE region IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'property_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE property_type IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'bedrooms' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bedrooms IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'available_units' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE available_units IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE created_at IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
UNION ALL
SELECT 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS DOUBLE) / count(*) AS null_ratio FROM property_details
