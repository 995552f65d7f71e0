SELECT kind, file_path, count(*) AS line_count, count(*) FILTER (skipped) AS skipped_lines,
       count(doc) AS record_lines, count(*) FILTER (NOT skipped AND doc IS NULL) AS malformed_lines,
       coalesce(sum(strlen(line_text)) FILTER (doc IS NOT NULL), 0)::BIGINT AS record_bytes,
       coalesce(max(strlen(line_text)) FILTER (doc IS NOT NULL), 0) AS max_record_bytes
FROM {{landed}}
WHERE kind IN ('bars', 'fundamentals', 'news', 'options')
GROUP BY kind, file_path
