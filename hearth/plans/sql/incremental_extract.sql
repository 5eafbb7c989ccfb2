SELECT * FROM operational_history WHERE ingested_at > TIMESTAMP '2024-12-01 00:00:00'
