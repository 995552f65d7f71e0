-- The rows of the four fact tables, in the columns that they share.
SELECT 'bars' AS table_name, tenant_id, vendor, symbol, timeframe, ts AS time FROM bars
UNION ALL SELECT 'fundamentals', tenant_id, vendor, symbol, NULL, as_of FROM fundamentals
UNION ALL SELECT 'news', tenant_id, vendor, symbol, NULL, published_at FROM news
UNION ALL SELECT 'options_snap', tenant_id, vendor, symbol, NULL, ts FROM options_snap
