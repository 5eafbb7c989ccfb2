WITH silver AS (
  SELECT event_id, property_id, event_type, event_ts FROM (
    SELECT event_id, property_id, nullif(trim(event_type, ' '), '') AS event_type, event_ts,
      row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) AS rn
    FROM operational_history WHERE event_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT property_id, event_type, count(*) AS events,
  min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM silver GROUP BY property_id, event_type
