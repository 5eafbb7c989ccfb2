SELECT * FROM tenancy_records WHERE updated_at >= TIMESTAMP '2024-12-01 00:00:00' AND updated_at < TIMESTAMP '2025-01-01 00:00:00'
