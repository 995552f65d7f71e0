SELECT * EXCLUDE (created_at, updated_at)
FROM options_snap
WHERE tenant_id IN (SELECT id FROM tenants WHERE tenant_id = 'amber_heron') AND option_type = 'C'
