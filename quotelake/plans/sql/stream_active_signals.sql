SELECT provider, symbol, signal_name, ts, signal_value, score,
       ts >= TIMESTAMPTZ '2025-06-30 23:55:00Z' AS is_active
FROM {{stored_signals}}
QUALIFY row_number() OVER (PARTITION BY provider, symbol, signal_name ORDER BY ts DESC) = 1
