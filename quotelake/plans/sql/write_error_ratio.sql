SELECT emitter, date_trunc('minute', ts) AS minute_start,
       coalesce(sum(increase) FILTER (metric LIKE '%errors%'), 0) AS error_increase,
       coalesce(sum(increase) FILTER (metric LIKE '%batches%'), 0) AS batch_increase,
       error_increase / nullif(batch_increase, 0) AS error_ratio
FROM {{readings}}
WHERE increase IS NOT NULL
  AND metric IN ('worker_write_errors_total', 'worker_batches_written_total')
GROUP BY emitter, minute_start
