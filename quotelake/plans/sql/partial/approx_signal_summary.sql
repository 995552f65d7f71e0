-- With the true numbers in place of the estimates.
SELECT provider, ts::DATE AS signal_day, count(DISTINCT symbol) AS true_symbols,
       count(*) AS true_signals, min(ts) AS first_ts, max(ts) AS last_ts
FROM {{stored_signals}}
GROUP BY ALL
