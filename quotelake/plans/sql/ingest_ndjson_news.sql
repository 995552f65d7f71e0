WITH delivered AS (
    SELECT TRY_CAST(doc ->> 'published_at' AS TIMESTAMPTZ) AS published_at, tenant_id, vendor,
           symbol, doc ->> 'title' AS title, doc ->> 'url' AS url,
           TRY_CAST(doc ->> 'sentiment_score' AS DECIMAL(5, 4)) AS sentiment_score
    FROM {{valid_records}}
    WHERE kind = 'news'
    QUALIFY row_number() OVER (
        PARTITION BY published_at, tenant_id, vendor, symbol, title ORDER BY line_id DESC
    ) = 1
), written AS (
    SELECT d.*, n.id AS stored_id, CASE WHEN n.id IS NULL THEN 'insert' ELSE 'update' END AS action
    FROM delivered AS d LEFT JOIN news AS n
      ON d.published_at = n.published_at AND d.tenant_id = n.tenant_id AND d.vendor = n.vendor
     AND d.symbol IS NOT DISTINCT FROM n.symbol AND d.title = n.title
), stored AS (SELECT * EXCLUDE (created_at, updated_at) RENAME (id AS stored_id) FROM news)
SELECT * FROM written
UNION ALL BY NAME
SELECT *, 'keep' AS action
FROM stored ANTI JOIN written USING (stored_id, published_at, tenant_id, vendor)
