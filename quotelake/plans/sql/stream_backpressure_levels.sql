SELECT entry_id, coordinator_id, ts, ['ok', 'soft', 'hard'][severity + 1] AS level,
       CASE WHEN drains THEN 'queue_recovered' END AS reason, queue_size, capacity,
       queue_size::DOUBLE / capacity AS utilization
FROM {{queue_entries}}
WHERE severity > severity_before OR drains AND severity_before > 0
