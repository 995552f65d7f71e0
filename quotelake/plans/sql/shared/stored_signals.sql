-- The last delivery of each signal.
SELECT * FROM {{accepted_signals}}
QUALIFY row_number() OVER (PARTITION BY provider, symbol, ts, signal_name ORDER BY seq DESC) = 1
