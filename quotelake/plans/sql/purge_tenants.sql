SELECT table_name, tenant_id, count(*) FILTER (purged) AS rows_deleted,
       count(*) FILTER (NOT purged) AS rows_kept
FROM (
    SELECT *, tenant_id IN (
        SELECT id FROM tenants WHERE tenant_id IN ('slate_heron', 'jade_heron')
    ) AS purged
    FROM {{facts}}
)
GROUP BY ALL
