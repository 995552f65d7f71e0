WITH labelled AS (
    SELECT * REPLACE (coalesce(nullif(provider, ''), 'unknown') AS provider) FROM {{runs}}
)
SELECT job_name, provider, run_mode, status, le,
       count(*) FILTER (elapsed_ms <= le * 1000) AS run_count
FROM (
    SELECT *, unnest([1, 5, 10, 30, 60, 300, 600, 1800, 3600, 'inf'::DOUBLE]) AS le
    FROM labelled WHERE status <> 'running'
)
GROUP BY job_name, provider, run_mode, status, le
UNION ALL
SELECT job_name, provider, run_mode, 'started', 'inf'::DOUBLE, count(*)
FROM labelled
GROUP BY job_name, provider, run_mode
