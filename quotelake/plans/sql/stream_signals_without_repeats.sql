SELECT * FROM {{stream_signals_to_store}}
