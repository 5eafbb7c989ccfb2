SELECT 'operational_history' AS source,
  greatest(TIMESTAMP '2024-12-01 00:00:00', coalesce(max(ingested_at), TIMESTAMP '2024-12-01 00:00:00')) AS mark
FROM operational_history WHERE ingested_at > TIMESTAMP '2024-12-01 00:00:00'
