WITH rules(metric, alert, wait) AS (VALUES
    ('schema_drift_active_total', 'drift_active', 60),
    ('registry_sync_age_seconds', 'registry_sync_stale', 15),
    ('schema_registry_errors_total', 'registry_unreachable', 10)
), checks AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY series ORDER BY ts) > INTERVAL 5 MINUTE AS after_gap,
           CASE alert WHEN 'drift_active' THEN reading > 0
                      WHEN 'registry_sync_stale' THEN reading > 300
                      ELSE bool_or(reading > 0 AND reading <> previous) OVER (
                          PARTITION BY series ORDER BY epoch_us(ts)
                          RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
                      ) END IS TRUE AS holds
    FROM {{readings}} JOIN rules USING (metric)
), holding AS (
    SELECT *, count(*) FILTER (NOT holds OR after_gap) OVER (PARTITION BY series ORDER BY ts)
                  AS breaks
    FROM checks
    QUALIFY holds
)
SELECT alert, emitter, track, schema_name, pending_at,
       min(ts) FILTER (ts >= pending_at + to_minutes(wait)) AS firing_at, max(ts) AS last_at
FROM (SELECT *, min(ts) OVER (PARTITION BY series, breaks) AS pending_at FROM holding)
GROUP BY series, alert, emitter, track, schema_name, pending_at
HAVING firing_at IS NOT NULL
