SELECT * EXCLUDE (kind) FROM {{delivered_bars}} WHERE kind = 'bars'
