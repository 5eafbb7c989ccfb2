WITH items_occupancy AS (
  SELECT page, CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
  FROM api_pages WHERE endpoint = 'occupancy'
),
occ_occupancy AS (
  SELECT page, CAST(i AS INTEGER) AS position, json_extract(items, '$[' || (i - 1) || ']') AS item
  FROM items_occupancy, range(CAST(1 AS BIGINT), CAST(CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items) ELSE 0 END AS BIGINT) + 1) AS r(i)
),
records_occupancy AS (
  SELECT page, position,
    CASE WHEN try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.property_id') AS DECIMAL(38,9)) AS BIGINT) END AS property_id,
    CASE WHEN regexp_full_match(json_extract_string(item, '$.as_of_date'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(json_extract_string(item, '$.as_of_date'), '%Y-%m-%d') AS DATE) END AS as_of_date,
    CASE WHEN try_cast(json_extract_string(item, '$.occupied_units') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.occupied_units') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.occupied_units') AS DECIMAL(38,9)) AS INTEGER) END AS occupied_units,
    CASE WHEN try_cast(json_extract_string(item, '$.available_units') AS DECIMAL(38,9)) = floor(try_cast(json_extract_string(item, '$.available_units') AS DECIMAL(38,9))) THEN try_cast(try_cast(json_extract_string(item, '$.available_units') AS DECIMAL(38,9)) AS INTEGER) END AS available_units
  FROM occ_occupancy
),
silver_occupancy AS (
  SELECT property_id, as_of_date, occupied_units, available_units, 'webapi:occupancy' AS source_system, TIMESTAMP '2025-01-06 09:00:00' AS silver_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id, as_of_date ORDER BY page DESC, position DESC) AS rn FROM records_occupancy
  ) WHERE rn = 1
)
SELECT * FROM silver_occupancy
