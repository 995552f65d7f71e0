-- The records that are bound for a fact table: NDJSON lines and the items of dead letters.
SELECT line_id, 0 AS item, kind, kind AS target, file_path, session_tenant, doc
FROM {{landed}}
WHERE kind IN ('bars', 'fundamentals', 'news', 'options') AND NOT skipped
UNION ALL
SELECT line_id, part.key::INTEGER, kind, 'bars', file_path, session_tenant,
       CASE WHEN part.type = 'OBJECT' THEN part.value END
FROM {{landed}}, json_each(doc, '$.items') AS part
WHERE kind = 'dead_letter' AND json_type(doc, '$.items') = 'ARRAY'
