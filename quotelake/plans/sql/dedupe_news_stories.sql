SELECT published_at, tenant_id, vendor, symbol, title, url, sentiment_score, id,
       count(*) OVER story AS copy_count, min(created_at) OVER story AS first_stored_at
FROM news
WINDOW story AS (PARTITION BY published_at, tenant_id, vendor, symbol, title)
QUALIFY row_number() OVER (story ORDER BY updated_at DESC, id DESC) = 1
