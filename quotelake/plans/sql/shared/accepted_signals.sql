-- The signal deliveries that have all required values, each once.
SELECT DISTINCT * REPLACE (upper(symbol) AS symbol)
FROM signal_feed
WHERE COLUMNS(['provider', 'symbol', 'ts', 'signal_name', 'signal_value']) IS NOT NULL
