SELECT * EXCLUDE (seq, received_at)
FROM {{stored_signals}}
WHERE ts >= TIMESTAMPTZ '2025-06-30 23:55:00Z'
QUALIFY row_number() OVER (PARTITION BY provider, symbol, signal_name ORDER BY ts DESC) = 1
