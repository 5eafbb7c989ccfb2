SELECT * FROM (VALUES
  ('start_date', 'TYPE', 'date', 'string', (SELECT count(*) FROM tenancy_landing WHERE start_date IS NOT NULL AND NOT (regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL))),
  ('end_date', 'TYPE', 'date', 'string', (SELECT count(*) FROM tenancy_landing WHERE end_date IS NOT NULL AND NOT (regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL))),
  ('weekly_rent', 'TYPE', 'decimal(10,2)', 'string', (SELECT count(*) FROM tenancy_landing WHERE weekly_rent IS NOT NULL AND try_cast(weekly_rent AS DECIMAL(10,2)) IS NULL)),
  ('move_in_reason', 'MISSING', 'string', NULL, NULL),
  ('ingested_at', 'EXTRA', NULL, 'timestamp', NULL),
  ('landing_date', 'EXTRA', NULL, 'date', NULL)
) AS t(column_name, problem, expected_type, actual_type, bad_values)
