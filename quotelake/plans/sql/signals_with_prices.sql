SELECT s.provider, s.symbol, s.ts, signal_name, signal_value, b.ts AS bar_ts, close_price
FROM {{stored_signals}} AS s
ASOF LEFT JOIN (SELECT * FROM {{stored_bars}} WHERE bar_interval = '5min') AS b
  ON s.provider = b.provider AND s.symbol = b.symbol AND s.ts - INTERVAL 5 MINUTE >= b.ts
