SELECT symbol, vendor, close_price AS price, ts AS price_timestamp
FROM bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tenant_id, vendor, timeframe) = 1
