SELECT DATE '1970-01-01' + floor(epoch(ts) / 86400 / 7)::INTEGER * 7 AS chunk_start,
       CASE WHEN bool_and(expired) THEN 'drop' WHEN bool_or(expired) THEN 'trim' ELSE 'keep' END
           AS action,
       count(*) FILTER (expired) AS rows_deleted, count(*) FILTER (NOT expired) AS rows_kept,
       min(ts) FILTER (NOT expired) AS first_kept_ts
FROM (SELECT ts, ts < TIMESTAMPTZ '2025-07-01 00:00:00Z' - INTERVAL 90 DAY AS expired FROM bars)
GROUP BY chunk_start
