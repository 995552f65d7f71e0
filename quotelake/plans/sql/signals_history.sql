SELECT * EXCLUDE (seq, received_at),
       row_number() OVER (PARTITION BY provider, symbol ORDER BY ts DESC, signal_name)::INTEGER
           AS place
FROM {{stored_signals}}
WHERE signal_name IN ('trend_score', 'mean_revert')
  AND ts BETWEEN TIMESTAMPTZ '2025-05-01 00:00:00Z' AND TIMESTAMPTZ '2025-07-01 00:00:00Z'
QUALIFY place <= 1000
