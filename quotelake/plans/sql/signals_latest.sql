SELECT * EXCLUDE (seq, received_at),
       row_number() OVER (PARTITION BY provider, symbol ORDER BY ts DESC, signal_name)::INTEGER
           AS place
FROM {{stored_signals}}
QUALIFY place <= 100
