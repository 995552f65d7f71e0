-- Without error_message, whose wording is free.
WITH failed AS (
    SELECT DISTINCT load_id FROM ohlcv_feed ANTI JOIN {{accepted_bars}} USING (seq)
), written AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY provider, symbol, bar_interval, ts) AS wins
    FROM {{accepted_bars}} ANTI JOIN failed USING (load_id)
)
SELECT load_id, 'success' AS status, count(*) AS rows_written, count(*) FILTER (wins) AS keys_held,
       list_sort(list(DISTINCT symbol)) AS symbols, min(ts) AS min_ts, max(ts) AS max_ts
FROM written
GROUP BY load_id
UNION ALL
SELECT load_id, 'failure', 0, 0, NULL, NULL, NULL FROM failed
