WITH delivered AS (SELECT * EXCLUDE (line_id, kind) FROM {{delivered_bars}} WHERE kind = 'bars')
SELECT delivered.*, CASE WHEN created_at IS NULL THEN 'insert' ELSE 'update' END AS action
FROM delivered LEFT JOIN bars USING (ts, tenant_id, vendor, symbol, timeframe)
UNION ALL BY NAME
SELECT * EXCLUDE (created_at, updated_at), 'keep' AS action
FROM bars ANTI JOIN delivered USING (ts, tenant_id, vendor, symbol, timeframe)
