SELECT replayed.* EXCLUDE (kind),
       CASE WHEN created_at IS NULL THEN 'insert' ELSE 'update' END AS action
FROM {{delivered_bars}} AS replayed LEFT JOIN bars USING (ts, tenant_id, vendor, symbol, timeframe)
WHERE kind = 'dead_letter'
