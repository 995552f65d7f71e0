SELECT metric, count(*) AS series_count, sum(latest) AS current_total,
       coalesce(sum(increase), 0) AS total_increase
FROM (
    SELECT metric, arg_max(reading, ts) AS latest, sum(increase) AS increase
    FROM {{readings}}
    GROUP BY metric, series
)
WHERE metric IN (
    'coord_items_submitted_total', 'coord_items_dropped_total',
    'worker_batches_written_total', 'worker_write_errors_total'
)
GROUP BY metric
