SELECT metric, emitter, worker, cause, date_trunc('minute', ts) AS minute_start,
       sum(increase) / 60 AS rate_per_s
FROM {{readings}}
WHERE increase IS NOT NULL AND metric IN (
    'coord_items_submitted_total', 'coord_items_dropped_total',
    'worker_batches_written_total', 'worker_write_errors_total'
)
GROUP BY ALL
