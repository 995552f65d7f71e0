-- Without line_text, whose spelling is free.
SELECT ts, tenant_id, vendor, symbol, timeframe
FROM bars
WHERE tenant_id IN (SELECT id FROM tenants WHERE tenant_id = 'amber_heron') AND vendor = 'varnex'
  AND ts >= TIMESTAMPTZ '2025-02-01 00:00:00Z' AND ts < TIMESTAMPTZ '2025-06-30 23:59:00Z'
