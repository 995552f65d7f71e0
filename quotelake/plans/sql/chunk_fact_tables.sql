WITH chunked AS (
    SELECT *, CASE table_name WHEN 'fundamentals' THEN 90 WHEN 'news' THEN 30 ELSE 7 END AS width,
           DATE '1970-01-01' + floor(epoch(time) / 86400 / width)::INTEGER * width AS chunk_start
    FROM {{facts}}
)
SELECT table_name, chunk_start, chunk_start + width AS chunk_end, count(*) AS row_count,
       min(time) AS first_time, max(time) AS last_time
FROM chunked
GROUP BY ALL
