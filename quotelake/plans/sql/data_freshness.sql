SELECT tenant_id, table_name, max(time) AS latest_time
FROM {{tenant_tables}} LEFT JOIN {{facts}} USING (tenant_id, table_name)
WHERE table_name <> 'options_snap'
GROUP BY ALL
