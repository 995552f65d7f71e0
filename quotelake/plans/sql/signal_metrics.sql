SELECT provider, symbol, signal_name, count(*) FILTER (recent) AS signal_count,
       min(signal_value) FILTER (recent) AS min_value,
       max(signal_value) FILTER (recent) AS max_value,
       avg(signal_value) FILTER (recent) AS avg_value,
       min(ts) FILTER (recent) AS earliest_ts, max(ts) FILTER (recent) AS latest_ts
FROM (SELECT *, ts >= TIMESTAMPTZ '2025-06-30 00:00:00Z' AS recent FROM {{stored_signals}})
GROUP BY ALL
