WITH attempts AS (
    SELECT *, status = 'failure' AS failed, count(*) FILTER (status = 'success') OVER (
        PARTITION BY coordinator_id ORDER BY entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS streak
    FROM {{writes}}
    WHERE status IN ('success', 'failure')
)
SELECT list(entry_id ORDER BY entry_id)[5] AS entry_id, coordinator_id,
       list(ts ORDER BY entry_id)[5] AS opened_at, count(*) FILTER (failed) AS failure_count,
       arg_max(ts, entry_id) FILTER (failed) + INTERVAL 60 SECOND AS half_open_at,
       max(ts) FILTER (NOT failed) AS closed_at
FROM attempts
GROUP BY coordinator_id, streak
HAVING failure_count >= 5
