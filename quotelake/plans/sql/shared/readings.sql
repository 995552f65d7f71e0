-- One finite value per series and time, with the value before it and the increase since.
SELECT *, lag(reading) OVER (PARTITION BY series ORDER BY ts) AS previous,
       CASE WHEN reading < previous THEN reading ELSE reading - previous END AS increase
FROM (
    SELECT * EXCLUDE (sample_value), max(sample_value) AS reading,
           row(metric, emitter, worker, cause, track, schema_name, le) AS series
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
)
