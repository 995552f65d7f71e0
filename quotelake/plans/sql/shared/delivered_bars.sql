-- Per kind of landed file, the last valid record of each bar.
SELECT TRY_CAST(doc ->> 'ts' AS TIMESTAMPTZ) AS ts, tenant_id, vendor, symbol,
       doc ->> 'timeframe' AS timeframe,
       TRY_CAST(doc ->> 'open_price' AS DECIMAL(20, 8)) AS open_price,
       TRY_CAST(doc ->> 'high_price' AS DECIMAL(20, 8)) AS high_price,
       TRY_CAST(doc ->> 'low_price' AS DECIMAL(20, 8)) AS low_price,
       TRY_CAST(doc ->> 'close_price' AS DECIMAL(20, 8)) AS close_price,
       TRY_CAST(doc ->> 'volume' AS BIGINT) AS volume, line_id, kind
FROM {{valid_records}}
WHERE target = 'bars'
QUALIFY row_number() OVER (
    PARTITION BY kind, ts, tenant_id, vendor, symbol, timeframe ORDER BY line_id DESC, item DESC
) = 1
