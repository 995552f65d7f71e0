SELECT tenant_id, vendor, symbol, timeframe, date_trunc('week', ts) AS bucket_start,
       first(open_price ORDER BY ts) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY ts) AS close_price,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM bars
GROUP BY ALL
