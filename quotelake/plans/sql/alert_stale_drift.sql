WITH newest AS (
    SELECT *, epoch(TIMESTAMPTZ '2025-07-01 00:00:00Z') - sample_value AS age_s
    FROM metric_samples
    WHERE metric = 'schema_drift_last_detected_timestamp'
      AND isfinite(sample_value) AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY emitter, track, schema_name ORDER BY ts DESC, sample_value DESC
    ) = 1
)
SELECT emitter, track, schema_name, 'drift_sustained' AS alert, age_s
FROM newest WHERE sample_value > 0 AND age_s > 1800
UNION ALL
SELECT emitter, track, schema_name, 'detection_stale', age_s FROM newest WHERE age_s > 172800
