SELECT * EXCLUDE (seq, received_at) FROM {{stored_signals}}
