SELECT provider, symbol, ts, signal_name, signal_value, score, metadata,
       arg_min(received_at, seq) OVER signal AS created_at, received_at AS updated_at,
       count(*) OVER signal - 1 AS update_count
FROM {{signal_changes}}
WINDOW signal AS (PARTITION BY provider, symbol, ts, signal_name)
QUALIFY seq = max(seq) OVER signal
