WITH reports AS (
    SELECT line_id, doc ->> 'service' AS service, TRY_CAST((doc -> 'ts')::VARCHAR AS DOUBLE) AS ts,
           len(list_filter(
               json_extract(doc, '$.components[*]'),
               lambda part: (part ->> 'state') IS DISTINCT FROM 'healthy'
           )) > 0 AS degraded
    FROM {{landed}}
    WHERE kind = 'health' AND json_type(doc, '$.service') = 'VARCHAR'
)
SELECT service, CASE WHEN degraded THEN 'degraded' ELSE 'healthy' END AS latest_state,
       line_id AS latest_line_id, count(*) OVER history AS report_count,
       count(*) FILTER (degraded) OVER history AS degraded_count
FROM reports
WHERE ts IS NOT NULL
WINDOW history AS (PARTITION BY service)
QUALIFY row_number() OVER (history ORDER BY ts DESC, line_id DESC) = 1
