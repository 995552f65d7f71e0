SELECT provider, symbol, bar_interval, date_trunc('hour', ts) AS bucket_start,
       arg_min(open_price, ts) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, ts) AS close_price, sum(volume) AS volume,
       count(*) AS bar_count,
       count(*) >= CASE bar_interval WHEN '1min' THEN 60 ELSE 12 END AS is_complete
FROM {{stored_bars}}
WHERE bar_interval IN ('1min', '5min') AND isfinite(COLUMNS('_price|volume'))
GROUP BY provider, symbol, bar_interval, bucket_start
