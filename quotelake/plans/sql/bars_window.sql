SELECT * EXCLUDE (created_at, updated_at), row_number() OVER (ORDER BY ts) AS place
FROM bars
WHERE tenant_id IN (SELECT id FROM tenants WHERE tenant_id = 'amber_heron')
  AND vendor = 'varnex' AND symbol = 'ZYQX' AND timeframe = '1m'
  AND ts >= TIMESTAMPTZ '2025-03-01 00:00:00Z' AND ts < TIMESTAMPTZ '2025-06-30 23:59:00Z'
