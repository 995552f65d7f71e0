-- Without idempotency_key, whose spelling is free.
SELECT provider, symbol, bar_interval, earlier + to_minutes(step) AS gap_start, ts AS gap_end,
       ceil((epoch_us(ts) - epoch_us(earlier)) / (step * 60e6) - 1)::BIGINT AS missing_bars
FROM (
    SELECT *, CASE bar_interval WHEN '1min' THEN 1 WHEN '5min' THEN 5 WHEN '1h' THEN 60 END AS step,
           lag(ts) OVER (PARTITION BY provider, symbol, bar_interval ORDER BY ts) AS earlier
    FROM {{stored_bars}}
)
WHERE earlier::DATE = ts::DATE AND ts > earlier + to_minutes(step)
