SELECT run_id, job_name, provider, started_at, last_heartbeat, rows_written
FROM {{runs}}
WHERE status = 'running'
  AND (last_heartbeat IS NULL OR last_heartbeat < TIMESTAMPTZ '2025-06-30 23:45:00Z')
