-- Without the stored sizes.
WITH stored AS (
    SELECT 'provider_bars' AS table_name, 90 AS age, ts, [provider, symbol, bar_interval] AS segment
    FROM {{stored_bars}}
    UNION ALL
    SELECT 'signals', 30, ts, [provider, symbol, signal_name] FROM {{stored_signals}}
), chunked AS (
    SELECT *, DATE '1970-01-01' + floor(epoch(ts) / 86400 / 7)::INTEGER * 7 AS chunk_start
    FROM stored
)
SELECT table_name, chunk_start, chunk_start + 7 <= DATE '2025-07-01' - age AS compacted,
       count(*) AS row_count, count(DISTINCT segment) AS segment_count
FROM chunked
GROUP BY ALL
