SELECT 'repair_history.property_id' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.property_id) AS BIGINT) AS orphan_keys FROM repair_history c WHERE c.property_id IS NOT NULL AND c.property_id NOT IN (SELECT property_id FROM property_details WHERE property_id IS NOT NULL)
UNION ALL
SELECT 'compliance_records.property_id' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.property_id) AS BIGINT) AS orphan_keys FROM compliance_records c WHERE c.property_id IS NOT NULL AND c.property_id NOT IN (SELECT property_id FROM property_details WHERE property_id IS NOT NULL)
UNION ALL
SELECT 'tenancy_records.property_id' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.property_id) AS BIGINT) AS orphan_keys FROM tenancy_records c WHERE c.property_id IS NOT NULL AND c.property_id NOT IN (SELECT property_id FROM property_details WHERE property_id IS NOT NULL)
UNION ALL
SELECT 'financial_transactions.tenancy_id' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.tenancy_id) AS BIGINT) AS orphan_keys FROM financial_transactions c WHERE c.tenancy_id IS NOT NULL AND c.tenancy_id NOT IN (SELECT tenancy_id FROM tenancy_records WHERE tenancy_id IS NOT NULL)
UNION ALL
SELECT 'repair_history.contractor_id' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.contractor_id) AS BIGINT) AS orphan_keys FROM repair_history c WHERE c.contractor_id IS NOT NULL AND c.contractor_id NOT IN (SELECT contractor_id FROM contractor_info WHERE contractor_id IS NOT NULL)
