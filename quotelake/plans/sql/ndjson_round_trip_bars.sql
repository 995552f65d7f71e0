SELECT * EXCLUDE (created_at, updated_at), vendor = 'varnex' AS restored FROM bars
