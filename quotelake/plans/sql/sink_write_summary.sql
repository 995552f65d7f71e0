WITH slots AS (
    SELECT DISTINCT coordinator_id, unnest(['bars', 'fundamentals', 'news', 'options']) AS sink
    FROM coordinator_log
), decided AS (SELECT * FROM {{writes}} WHERE status IN ('success', 'failure'))
SELECT coordinator_id, sink, count(*) FILTER (status = 'success') AS success_count,
       count(*) FILTER (status = 'failure') AS failure_count,
       coalesce(sum(batch_rows) FILTER (status = 'success'), 0)::BIGINT AS rows_written,
       coalesce(success_count / nullif(count(status), 0), 1) AS success_rate,
       coalesce(avg(latency_s) FILTER (isfinite(latency_s)), 0) AS avg_latency_s
FROM slots LEFT JOIN decided USING (coordinator_id, sink)
GROUP BY coordinator_id, sink
