SELECT min(entry_id) AS start_entry_id, coordinator_id, arg_min(ts, entry_id) AS started_at,
       arg_min(ts, entry_id) FILTER (severity = 2) AS hard_at,
       max(ts) FILTER (drains) AS recovered_at, max(queue_size) AS peak_size,
       count(*) AS entry_count
FROM {{queue_entries}}
WHERE severity + severity_before > 0
GROUP BY coordinator_id, stretch
