SELECT * FROM {{stream_backpressure_levels}}
