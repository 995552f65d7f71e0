SELECT * EXCLUDE (seq, load_id, received_at) FROM {{stored_bars}}
