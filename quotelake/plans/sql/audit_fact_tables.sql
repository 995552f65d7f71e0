WITH stored AS (
    SELECT 'bars' AS table_name, *, ts AS time, timeframe IS NULL AS lacking FROM bars
    UNION ALL BY NAME SELECT 'fundamentals' AS table_name, *, as_of AS time FROM fundamentals
    UNION ALL BY NAME
    SELECT 'news' AS table_name, *, published_at AS time, title IS NULL AS lacking FROM news
    UNION ALL BY NAME
    SELECT 'options_snap' AS table_name, *, ts AS time,
           expiry IS NULL OR option_type IS NULL OR strike IS NULL AS lacking
    FROM options_snap
), counts AS (
    SELECT table_name, count(*) AS row_count,
           count(*) FILTER (
               lacking OR time IS NULL OR tenant_id IS NULL OR vendor IS NULL
               OR symbol IS NULL AND table_name <> 'news'
           ) AS required,
           count(*) FILTER (abs(sentiment_score) > 1) AS "range",
           count(*) FILTER (length(vendor) > 50 OR length(symbol) > 20 OR length(timeframe) > 16)
               AS length,
           count(*) FILTER (symbol <> upper(symbol)) AS "case",
           count(*) FILTER (option_type NOT IN ('C', 'P')) AS domain,
           count(*) FILTER (tenant_id NOT IN (SELECT id FROM tenants)) AS unknown_tenant,
           count(*) - count(DISTINCT row(
               time, tenant_id, vendor, coalesce(id, symbol), timeframe, expiry, option_type, strike
           )) AS duplicate_key
    FROM stored
    GROUP BY table_name
), totals AS (
    SELECT table_name, coalesce(COLUMNS(counts.* EXCLUDE (table_name)), 0)
    FROM (SELECT unnest(['bars', 'fundamentals', 'news', 'options_snap']) AS table_name)
    LEFT JOIN counts USING (table_name)
)
UNPIVOT totals ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME rule VALUE violations
