-- The provider bar deliveries without a null, each once.
SELECT DISTINCT * REPLACE (upper(symbol) AS symbol)
FROM ohlcv_feed
WHERE COLUMNS(*) IS NOT NULL
