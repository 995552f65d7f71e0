SELECT signal_name, count(*) AS signal_count, list_sort(list(DISTINCT provider)) AS providers,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {{stored_signals}}
GROUP BY ALL
