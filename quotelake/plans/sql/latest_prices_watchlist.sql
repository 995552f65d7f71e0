SELECT vendor, symbol, price, price_timestamp
FROM {{latest_prices}}
WHERE tenant_id IN (SELECT id FROM tenants WHERE tenant_id = 'amber_heron') AND vendor = 'varnex'
  AND symbol IN (SELECT upper(symbol) FROM signal_feed)
