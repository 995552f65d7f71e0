-- The last delivery of each provider bar.
SELECT * FROM {{accepted_bars}}
QUALIFY row_number() OVER (PARTITION BY provider, symbol, bar_interval, ts ORDER BY seq DESC) = 1
