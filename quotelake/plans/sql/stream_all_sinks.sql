WITH outcomes AS (
    SELECT 'bars' AS kind, action FROM {{ingest_ndjson_bars}}
    UNION ALL SELECT 'fundamentals', action FROM {{ingest_ndjson_fundamentals}}
    UNION ALL SELECT 'news', action FROM {{ingest_ndjson_news}}
    UNION ALL SELECT 'options', action FROM {{ingest_ndjson_options}}
), sizes AS (
    SELECT kind, count(*) FILTER (action = 'insert') AS inserted, count(*) AS total
    FROM outcomes GROUP BY kind
)
SELECT kind, coalesce(valid, 0) AS lines_written,
       coalesce(sent, 0) - coalesce(valid, 0) AS lines_rejected,
       coalesce(inserted, 0) AS rows_inserted, coalesce(total, 0) AS table_rows
FROM (SELECT unnest(['bars', 'fundamentals', 'news', 'options']) AS kind)
LEFT JOIN (SELECT kind, count(*) AS sent FROM {{records}} GROUP BY kind) USING (kind)
LEFT JOIN (SELECT kind, count(*) AS valid FROM {{valid_records}} GROUP BY kind) USING (kind)
LEFT JOIN sizes USING (kind)
