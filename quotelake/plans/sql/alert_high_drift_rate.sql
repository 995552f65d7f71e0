WITH rates AS (
    SELECT DISTINCT emitter, track, ts, coalesce(sum(increase) OVER (
        PARTITION BY emitter, track ORDER BY epoch_us(ts)
        RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW
    ), 0) / 900 AS rate
    FROM {{readings}}
    WHERE metric = 'schema_drift_total'
), high AS (
    SELECT *, count(*) FILTER (rate <= 0.1) OVER (PARTITION BY emitter, track ORDER BY ts) AS breaks
    FROM rates
    QUALIFY rate > 0.1
)
SELECT emitter, track, pending_at,
       min(ts) FILTER (ts >= pending_at + INTERVAL 10 MINUTE) AS firing_at,
       max(ts) AS last_at, max(rate) AS peak_rate
FROM (SELECT *, min(ts) OVER (PARTITION BY emitter, track, breaks) AS pending_at FROM high)
GROUP BY emitter, track, pending_at
HAVING firing_at IS NOT NULL
