WITH clean AS (
  SELECT
    property_id,
    update_ts,
    nullif(trim(address_line, ' '), '') AS address_line,
    nullif(trim(postcode, ' '), '') AS postcode,
    nullif(trim(property_type, ' '), '') AS property_type,
    bedrooms,
    available_units,
    nullif(trim(letting_status, ' '), '') AS letting_status,
    ingested_at,
    landing_date
  FROM property_updates
),
batches AS (
  SELECT property_id, address_line, postcode, property_type, bedrooms, available_units, CAST(landing_date AS TIMESTAMP) AS batch_time FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id, landing_date ORDER BY update_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, address_line DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST, bedrooms DESC NULLS LAST, available_units DESC NULLS LAST, letting_status DESC NULLS LAST) AS rn
    FROM clean WHERE property_id IS NOT NULL AND update_ts IS NOT NULL
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, (row_number() OVER w = 1) OR address_line IS DISTINCT FROM lag(address_line) OVER w OR postcode IS DISTINCT FROM lag(postcode) OVER w OR property_type IS DISTINCT FROM lag(property_type) OVER w OR bedrooms IS DISTINCT FROM lag(bedrooms) OVER w OR available_units IS DISTINCT FROM lag(available_units) OVER w AS changed
  FROM batches WINDOW w AS (PARTITION BY property_id ORDER BY batch_time)
),
kept AS (SELECT * FROM flagged WHERE changed)
SELECT property_id, address_line, postcode, property_type, bedrooms, available_units, batch_time AS valid_from,
  lead(batch_time) OVER (PARTITION BY property_id ORDER BY batch_time) AS valid_to,
  lead(batch_time) OVER (PARTITION BY property_id ORDER BY batch_time) IS NULL AS is_current
FROM kept
