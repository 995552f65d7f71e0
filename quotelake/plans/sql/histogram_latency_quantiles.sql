WITH buckets AS (
    SELECT emitter, worker, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, le,
           sum(increase) AS seen
    FROM {{readings}}
    WHERE metric = 'worker_write_latency_seconds_bucket' AND le IS NOT NULL AND increase IS NOT NULL
    GROUP BY ALL
), framed AS (
    SELECT *, lag(le, 1, 0) OVER (histogram ORDER BY le) AS lower_le,
           lag(seen, 1, 0) OVER (histogram ORDER BY le) AS lower_seen,
           max(seen) FILTER (le = 'inf'::DOUBLE) OVER histogram AS total
    FROM buckets
    WINDOW histogram AS (PARTITION BY emitter, worker, window_start)
), quantiles AS (
    SELECT *, CASE WHEN le = 'inf'::DOUBLE THEN lower_le
                   ELSE lower_le + (le - lower_le) * (q * total - lower_seen) / (seen - lower_seen)
              END AS latency
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q FROM framed)
    WHERE total > 0 AND seen >= q * total
    QUALIFY row_number() OVER (PARTITION BY emitter, worker, window_start, q ORDER BY le) = 1
)
SELECT emitter, worker, window_start, total, max(latency) FILTER (q = 0.5) AS p50,
       max(latency) FILTER (q = 0.95) AS p95, max(latency) FILTER (q = 0.99) AS p99
FROM quantiles
GROUP BY ALL
