-- Every feedback line with its members and with those of them that break a rule.
WITH members AS (
    SELECT line_id, doc, doc ->> 'level' AS level,
           CASE WHEN json_type(doc, '$.coordinator_id') = 'VARCHAR'
                THEN doc ->> 'coordinator_id' END AS coordinator_id,
           CASE WHEN json_type(doc, '$.reason') = 'VARCHAR'
                THEN nullif(doc ->> 'reason', '') END AS reason,
           TRY_CAST((doc -> 'queue_size')::VARCHAR AS DOUBLE) AS queue_size,
           TRY_CAST((doc -> 'capacity')::VARCHAR AS DOUBLE) AS capacity,
           TRY_CAST((doc -> 'ts')::VARCHAR AS DOUBLE) AS ts
    FROM {{landed}}
    WHERE kind = 'feedback'
)
SELECT *, CASE WHEN doc IS NULL THEN ['malformed'] ELSE list_filter([
    CASE WHEN (capacity > 0 AND capacity % 1 = 0) IS NOT TRUE THEN 'capacity' END,
    CASE WHEN coordinator_id IS NULL THEN 'coordinator_id' END,
    CASE WHEN (level IN ('ok', 'soft', 'hard')) IS NOT TRUE THEN 'level' END,
    CASE WHEN (queue_size >= 0 AND queue_size % 1 = 0) IS NOT TRUE THEN 'queue_size' END,
    CASE WHEN json_type(doc, '$.source') <> 'VARCHAR' THEN 'source' END,
    CASE WHEN ts IS NULL THEN 'ts' END
], lambda fault: fault IS NOT NULL) END AS faults
FROM members
