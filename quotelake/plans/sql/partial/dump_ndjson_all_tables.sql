-- Without byte_count, which depends on how the lines are spelled.
SELECT tenant_id, table_name,
       table_name || '-ALL-ALL-2025-02-01T000000Z-MAX.ndjson.gz' AS file_name,
       count(time) AS row_count, min(time) AS first_time, max(time) AS last_time
FROM {{tenant_tables}}
LEFT JOIN (
    SELECT * FROM {{facts}}
    WHERE coalesce(timeframe, '5m') = '5m' AND time >= TIMESTAMPTZ '2025-02-01 00:00:00Z'
) USING (tenant_id, table_name)
GROUP BY ALL
