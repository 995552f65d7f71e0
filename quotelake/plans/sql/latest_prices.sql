SELECT tenant_id, vendor, symbol, close_price AS price, ts AS price_timestamp
FROM bars
QUALIFY row_number() OVER (PARTITION BY tenant_id, vendor, symbol ORDER BY ts DESC, timeframe) = 1
