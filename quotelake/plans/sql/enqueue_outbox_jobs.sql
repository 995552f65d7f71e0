WITH requests AS (
    SELECT DISTINCT idempotency_key, request_id, tenant_id, job_type, payload,
           coalesce(status, 'queued') AS status, coalesce(priority, 'medium') AS priority,
           coalesce(retries, 0) AS retries, created_at
    FROM outbox_requests
)
SELECT *, count(*) OVER offers - 1 AS ignored_count
FROM requests
WHERE tenant_id IN (SELECT id FROM tenants) AND idempotency_key IS NOT NULL
  AND job_type IS NOT NULL AND json_valid(payload)
  AND status IN ('queued', 'running', 'completed', 'failed', 'deadletter')
  AND priority IN ('low', 'medium', 'high', 'urgent')
WINDOW offers AS (PARTITION BY idempotency_key)
QUALIFY request_id = min(request_id) OVER offers
