-- Each tenant with each fact table.
SELECT id AS tenant_id, unnest(['bars', 'fundamentals', 'news', 'options_snap']) AS table_name
FROM tenants
