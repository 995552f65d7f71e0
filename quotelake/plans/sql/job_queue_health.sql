SELECT tenant_id, status, priority, count(*) AS job_count FROM {{enqueue_outbox_jobs}} GROUP BY ALL
