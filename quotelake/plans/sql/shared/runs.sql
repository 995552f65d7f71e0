-- The ledger: each run's first valid start, last valid completion and all its progress.
WITH events AS (SELECT DISTINCT * FROM run_events),
starts AS (
    SELECT run_id, job_name, dataset_name, provider, run_mode, code_version, event_ts AS started_at
    FROM events
    WHERE kind = 'start' AND job_name IS NOT NULL AND run_mode IN ('live', 'backfill')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_id) = 1
), endings AS (
    SELECT run_id, status, error_message, event_ts AS completed_at
    FROM events
    WHERE kind = 'complete' AND status IN ('success', 'failure', 'cancelled')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_id DESC) = 1
), progress AS (
    SELECT run_id, sum(rows_written) AS written, sum(rows_failed) AS failed,
           last(symbols ORDER BY event_id) FILTER (symbols IS NOT NULL) AS symbols,
           min(min_ts) AS min_ts, max(max_ts) AS max_ts,
           max(event_ts) FILTER (heartbeat) AS last_heartbeat
    FROM events
    WHERE kind = 'progress'
    GROUP BY run_id
)
SELECT run_id, job_name, dataset_name, provider, run_mode, code_version,
       coalesce(status, 'running') AS status, coalesce(written, 0)::BIGINT AS rows_written,
       coalesce(failed, 0)::BIGINT AS rows_failed, symbols, min_ts, max_ts, last_heartbeat,
       error_message, started_at, completed_at,
       round((epoch_us(completed_at) - epoch_us(started_at)) / 1000)::BIGINT AS elapsed_ms
FROM starts LEFT JOIN endings USING (run_id) LEFT JOIN progress USING (run_id)
