-- The signal deliveries that insert or update. Metadata is compared by its sorted JSON nodes.
WITH meanings AS (
    SELECT metadata, list_sort(list([
        node.fullkey,
        CASE WHEN node.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN node.atom::DOUBLE::VARCHAR
             ELSE coalesce(node.atom::VARCHAR, node.type) END
    ])) AS nodes
    FROM (SELECT DISTINCT metadata, TRY_CAST(metadata AS JSON) AS doc FROM signal_feed),
         json_tree(doc) AS node
    GROUP BY metadata
), versions AS (
    SELECT *, row(signal_value, score, coalesce(nodes::VARCHAR, metadata)) AS content
    FROM {{accepted_signals}} LEFT JOIN meanings USING (metadata)
)
SELECT *, CASE WHEN row_number() OVER earlier = 1 THEN 'insert' ELSE 'update' END AS action
FROM versions
WINDOW earlier AS (PARTITION BY provider, symbol, ts, signal_name ORDER BY seq)
QUALIFY content IS DISTINCT FROM lag(content) OVER earlier
