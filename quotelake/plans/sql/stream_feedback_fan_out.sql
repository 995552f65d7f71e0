SELECT coordinator_id, count(*) OVER (PARTITION BY coordinator_id) AS archived_events, level,
       queue_size::BIGINT AS queue_size, capacity::BIGINT AS capacity
FROM {{feedback}}
WHERE len(faults) = 0
QUALIFY row_number() OVER (PARTITION BY coordinator_id ORDER BY ts DESC, line_id DESC) = 1
