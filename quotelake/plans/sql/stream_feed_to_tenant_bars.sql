WITH typed AS (
    SELECT ts, tenants.id AS tenant_id, regexp_replace(provider, '(?s)_.*', '') AS vendor,
           upper(symbol) AS symbol,
           CASE bar_interval WHEN '1min' THEN '1m' WHEN '5min' THEN '5m' ELSE bar_interval END
               AS timeframe,
           TRY_CAST(COLUMNS('_price$')::VARCHAR AS DECIMAL(20, 8)),
           CASE WHEN volume = floor(volume) THEN TRY_CAST(volume AS BIGINT) END AS volume, seq,
           list_count([feed.open_price, feed.high_price, feed.low_price, feed.close_price,
                       feed.volume]) AS values_sent
    FROM ohlcv_feed AS feed JOIN tenants ON tenants.tenant_id = 'amber_heron'
), delivered AS (
    SELECT * EXCLUDE (values_sent)
    FROM typed
    WHERE ts IS NOT NULL AND length(vendor) <= 50 AND length(symbol) <= 20
      AND length(timeframe) <= 16
      AND values_sent = list_count([open_price, high_price, low_price, close_price, volume::DOUBLE])
    QUALIFY row_number() OVER (PARTITION BY ts, vendor, symbol, timeframe ORDER BY seq DESC) = 1
)
SELECT delivered.*, CASE WHEN created_at IS NULL THEN 'insert' ELSE 'update' END AS action
FROM delivered LEFT JOIN bars USING (ts, tenant_id, vendor, symbol, timeframe)
