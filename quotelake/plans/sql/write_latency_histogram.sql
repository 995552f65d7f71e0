SELECT sink, ts::DATE AS write_day, le, count(*) FILTER (latency_s <= le) AS write_count
FROM (
    SELECT *, unnest([0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, 'inf'::DOUBLE]) AS le
    FROM {{writes}}
    WHERE isfinite(latency_s)
)
GROUP BY sink, write_day, le
