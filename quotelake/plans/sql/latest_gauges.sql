WITH newest AS (
    SELECT * FROM metric_samples
    WHERE metric IN ('coord_queue_depth', 'coord_workers_alive', 'coord_circuit_state')
      AND isfinite(sample_value) AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY metric, emitter ORDER BY ts DESC, sample_value DESC) = 1
)
SELECT emitter, max(sample_value) FILTER (metric = 'coord_queue_depth') AS queue_depth,
       max(sample_value) FILTER (metric = 'coord_workers_alive') AS workers_alive,
       max(sample_value) FILTER (metric = 'coord_circuit_state') AS circuit_state,
       max(ts) AS last_sample_at
FROM newest
GROUP BY emitter
