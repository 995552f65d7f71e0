WITH outcomes AS (
    SELECT 'bars' AS kind, action FROM {{ingest_ndjson_bars}}
    UNION ALL SELECT 'fundamentals', action FROM {{ingest_ndjson_fundamentals}}
    UNION ALL SELECT 'news', action FROM {{ingest_ndjson_news}}
    UNION ALL SELECT 'options', action FROM {{ingest_ndjson_options}}
), updates AS (
    SELECT kind, count(*) AS updated FROM outcomes WHERE action = 'update' GROUP BY kind
)
SELECT kind, lines_written + lines_rejected AS submitted, lines_rejected AS rejected,
       rows_inserted AS inserted, coalesce(updated, 0) AS updated
FROM {{stream_all_sinks}} LEFT JOIN updates USING (kind)
