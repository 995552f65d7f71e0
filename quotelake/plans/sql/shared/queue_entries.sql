-- The usable puts and gets. A stretch ends with a get that drains the queue; severity is 0, 1 or 2.
WITH entries AS (
    SELECT DISTINCT entry_id, coordinator_id, ts, queue_size, capacity,
           op = 'get' AND queue_size <= capacity // 2 AS drains,
           CASE WHEN op = 'get' THEN 0
                WHEN queue_size >= greatest(capacity::BIGINT * 4 // 5, 1) THEN 2
                WHEN queue_size > capacity // 2 THEN 1
                ELSE 0 END AS severity
    FROM coordinator_log
    WHERE op IN ('put', 'get') AND queue_size IS NOT NULL AND capacity > 0
), stretches AS (
    SELECT *, sum(drains::INTEGER) OVER (PARTITION BY coordinator_id ORDER BY entry_id)
              - drains::INTEGER AS stretch
    FROM entries
)
SELECT *, coalesce(max(severity) OVER (
    PARTITION BY coordinator_id, stretch ORDER BY entry_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0) AS severity_before
FROM stretches
