SELECT * FROM {{stream_hourly_bars}}
