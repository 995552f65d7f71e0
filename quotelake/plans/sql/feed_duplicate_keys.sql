SELECT provider, symbol, bar_interval, ts, count(*) AS delivery_count,
       count(DISTINCT [open_price, high_price, low_price, close_price, volume]) AS version_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM {{accepted_bars}}
GROUP BY ALL
HAVING count(*) > 1
