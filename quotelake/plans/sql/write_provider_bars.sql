WITH changes AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume] AS content
    FROM {{accepted_bars}}
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY provider, symbol, bar_interval, ts ORDER BY seq)
)
SELECT provider, symbol, bar_interval, ts, open_price, high_price, low_price, close_price, volume,
       arg_min(received_at, seq) OVER bar AS created_at, received_at AS updated_at,
       count(*) OVER bar - 1 AS update_count
FROM changes
WINDOW bar AS (PARTITION BY provider, symbol, bar_interval, ts)
QUALIFY seq = max(seq) OVER bar
