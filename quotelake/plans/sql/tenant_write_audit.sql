WITH claims AS (
    SELECT session_tenant, file_path,
           CASE WHEN json_type(doc, '$.tenant_id') = 'VARCHAR' THEN doc ->> 'tenant_id' END
               AS claimed_tenant
    FROM {{landed}}
    WHERE kind IN ('bars', 'fundamentals', 'news', 'options') AND doc IS NOT NULL
)
SELECT session_tenant, claimed_tenant,
       CASE WHEN session_tenant IS NULL THEN 'no_session'
            WHEN claimed_tenant IS DISTINCT FROM session_tenant THEN 'foreign_tenant'
            WHEN claimed_tenant NOT IN (SELECT id FROM tenants) THEN 'unknown_tenant'
            ELSE 'allowed' END AS verdict,
       count(*) AS line_count, count(DISTINCT file_path) AS file_count
FROM claims
GROUP BY session_tenant, claimed_tenant
