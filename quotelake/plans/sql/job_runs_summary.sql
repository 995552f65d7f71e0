SELECT job_name, provider, status, count(*) AS run_count, avg(elapsed_ms) AS avg_duration_ms,
       sum(rows_written)::BIGINT AS total_rows, max(started_at) AS last_run_at,
       count(*) FILTER (status = 'failure') AS failure_count
FROM {{runs}}
WHERE started_at > TIMESTAMPTZ '2025-06-30 00:00:00Z'
GROUP BY job_name, provider, status
