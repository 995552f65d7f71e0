SELECT batch_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(*) FILTER (kind = 'bars') AS bar_rows,
       count(*) FILTER (kind = 'fundamentals') AS fundamental_rows,
       count(*) FILTER (kind = 'news') AS news_rows,
       count(*) FILTER (kind = 'options') AS option_rows,
       sum(strlen(line_text))::BIGINT AS byte_count
FROM (
    SELECT *, (row_number() OVER (ORDER BY line_id) - 1) // 1000 + 1 AS batch_no
    FROM {{landed}}
    WHERE kind IN ('bars', 'fundamentals', 'news', 'options') AND doc IS NOT NULL
)
GROUP BY batch_no
