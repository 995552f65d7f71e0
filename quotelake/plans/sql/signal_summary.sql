SELECT provider, count(*) FILTER (recent) AS total_signals,
       count(DISTINCT symbol) FILTER (recent) AS unique_symbols,
       count(DISTINCT signal_name) FILTER (recent) AS unique_signal_types,
       min(ts) FILTER (recent) AS earliest_signal_ts, max(ts) FILTER (recent) AS latest_signal_ts
FROM (SELECT *, ts >= TIMESTAMPTZ '2025-06-30 00:00:00Z' AS recent FROM {{stored_signals}})
GROUP BY ALL
