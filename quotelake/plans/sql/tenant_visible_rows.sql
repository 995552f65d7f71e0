SELECT tenant_id AS session_tenant, table_name, count(time) AS visible_rows,
       count(DISTINCT symbol) AS visible_symbols
FROM {{tenant_tables}} LEFT JOIN {{facts}} USING (tenant_id, table_name)
GROUP BY ALL
UNION ALL
SELECT NULL, unnest(['bars', 'fundamentals', 'news', 'options_snap']), 0, 0
