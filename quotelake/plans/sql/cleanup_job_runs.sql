SELECT run_id, job_name, status, started_at, completed_at
FROM {{runs}}
WHERE completed_at IS NULL OR completed_at >= TIMESTAMPTZ '2025-07-01 00:00:00Z' - INTERVAL 90 DAY
