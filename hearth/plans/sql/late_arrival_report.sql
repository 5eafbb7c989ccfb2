SELECT landing_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE date_diff('day', CAST(event_ts AS DATE), landing_date) > 1) AS BIGINT) AS late_rows,
  CAST(max(date_diff('day', CAST(event_ts AS DATE), landing_date)) AS INTEGER) AS max_late_days
FROM operational_history GROUP BY landing_date
