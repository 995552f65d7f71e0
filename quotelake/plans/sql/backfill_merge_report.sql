WITH sides AS (
    SELECT *, received_at >= TIMESTAMPTZ '2025-05-01 00:00:00Z' AS later,
           [open_price, high_price, low_price, close_price, volume] AS content
    FROM {{accepted_bars}}
), paired AS (
    SELECT provider, ts, arg_max(content, seq) FILTER (NOT later) AS stored,
           arg_max(content, seq) FILTER (later) AS delivered
    FROM sides
    GROUP BY provider, symbol, bar_interval, ts
)
SELECT provider, DATE '1970-01-01' + floor(epoch(ts) / 86400 / 7)::INTEGER * 7 AS chunk_start,
       count(*) FILTER (stored IS NULL) AS inserted,
       count(*) FILTER (stored <> delivered) AS updated,
       count(*) FILTER (stored = delivered) AS unchanged,
       count(*) FILTER (delivered IS NULL) AS kept
FROM paired
GROUP BY ALL
