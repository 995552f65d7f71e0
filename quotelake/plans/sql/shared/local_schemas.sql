-- Each local schema with its service's metadata and status. Documents compare by their JSON nodes.
WITH current_files AS (
    SELECT *, split_part(file_path, '/', 1) AS service,
           regexp_extract(file_path, '^[^/]+/([^/]+)\.json$', 1) AS schema_name
    FROM {{landed}}
    WHERE kind IN ('schema_local', 'schema_registry')
    QUALIFY row_number() OVER (PARTITION BY kind, file_path ORDER BY line_id DESC) = 1
), documents AS (
    SELECT * FROM current_files LEFT JOIN (
        SELECT line_id,
               list_sort(list([node.fullkey, coalesce(node.atom::VARCHAR, node.type)])) AS nodes
        FROM current_files, json_tree(doc) AS node
        GROUP BY line_id
    ) USING (line_id)
), metadata AS (
    SELECT service,
           CASE WHEN json_type(doc, '$.track') = 'VARCHAR' THEN doc ->> 'track' END AS track,
           CASE WHEN json_type(doc, '$.version') = 'VARCHAR' THEN doc ->> 'version' END AS version,
           CASE WHEN json_type(doc, '$.fetched_at') = 'VARCHAR' THEN doc ->> 'fetched_at' END
               AS fetched_at
    FROM documents
    WHERE kind = 'schema_local' AND schema_name = '_metadata'
)
SELECT own.service, own.schema_name, coalesce(track, 'v1') AS track,
       CASE WHEN own.doc IS NULL THEN 'unreadable'
            WHEN published.doc IS NULL THEN 'missing_in_registry'
            WHEN own.nodes = published.nodes THEN 'synced'
            ELSE 'drift' END AS status,
       version AS local_version, fetched_at
FROM documents AS own
LEFT JOIN metadata USING (service)
LEFT JOIN documents AS published
  ON published.kind = 'schema_registry'
 AND published.file_path = coalesce(track, 'v1') || '/' || own.schema_name || '.json'
WHERE own.kind = 'schema_local' AND own.schema_name NOT IN ('', '_metadata')
