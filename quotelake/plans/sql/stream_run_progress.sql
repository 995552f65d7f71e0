SELECT run_id, job_name, status, rows_written, rows_failed, started_at, last_heartbeat, completed_at
FROM {{runs}}
