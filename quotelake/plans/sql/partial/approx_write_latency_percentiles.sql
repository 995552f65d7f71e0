-- With all latencies in order in place of the estimated percentiles.
SELECT sink, count(*) AS write_count, list_sort(list(latency_s)) AS true_latencies,
       max(latency_s) AS max_latency_s
FROM {{writes}}
WHERE isfinite(latency_s)
GROUP BY sink
