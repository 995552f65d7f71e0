WITH delivered AS (
    SELECT TRY_CAST(doc ->> 'ts' AS TIMESTAMPTZ) AS ts, tenant_id, vendor, symbol,
           TRY_CAST(doc ->> 'expiry' AS DATE) AS expiry, doc ->> 'option_type' AS option_type,
           TRY_CAST(doc ->> 'strike' AS DECIMAL(12, 2)) AS strike,
           TRY_CAST(doc ->> 'iv' AS DECIMAL(6, 4)) AS iv,
           TRY_CAST(doc ->> 'delta' AS DECIMAL(8, 6)) AS delta,
           TRY_CAST(doc ->> 'gamma' AS DECIMAL(10, 8)) AS gamma,
           TRY_CAST(doc ->> 'oi' AS BIGINT) AS oi,
           TRY_CAST(doc ->> 'volume' AS BIGINT) AS volume,
           TRY_CAST(doc ->> 'spot' AS DECIMAL(12, 4)) AS spot
    FROM {{valid_records}}
    WHERE kind = 'options'
    QUALIFY row_number() OVER (
        PARTITION BY ts, tenant_id, vendor, symbol, expiry, option_type, strike
        ORDER BY line_id DESC
    ) = 1
)
SELECT delivered.*, CASE WHEN created_at IS NULL THEN 'insert' ELSE 'update' END AS action
FROM delivered
LEFT JOIN options_snap USING (ts, tenant_id, vendor, symbol, expiry, option_type, strike)
UNION ALL BY NAME
SELECT * EXCLUDE (created_at, updated_at), 'keep' AS action
FROM options_snap
ANTI JOIN delivered USING (ts, tenant_id, vendor, symbol, expiry, option_type, strike)
