-- A row for each record and rule that it breaks.
WITH records AS {{records}},
rules(targets, name, shape, required, size, places) AS (VALUES
    (['bars', 'fundamentals', 'news', 'options'], 'tenant_id', 'text', true, NULL, NULL),
    (['bars', 'fundamentals', 'news', 'options'], 'vendor', 'text', true, 50, NULL),
    (['bars', 'fundamentals', 'options'], 'symbol', 'text', true, 20, NULL),
    (['bars', 'options'], 'ts', 'time', true, NULL, NULL),
    (['bars', 'options'], 'volume', 'whole', false, NULL, NULL),
    (['bars'], 'timeframe', 'text', true, 16, NULL),
    (['bars'], 'open_price', 'decimal', false, 20, 8),
    (['bars'], 'high_price', 'decimal', false, 20, 8),
    (['bars'], 'low_price', 'decimal', false, 20, 8),
    (['bars'], 'close_price', 'decimal', false, 20, 8),
    (['fundamentals'], 'as_of', 'time', true, NULL, NULL),
    (['fundamentals'], 'total_assets', 'decimal', false, 25, 2),
    (['fundamentals'], 'total_liabilities', 'decimal', false, 25, 2),
    (['fundamentals'], 'net_income', 'decimal', false, 25, 2),
    (['fundamentals'], 'eps', 'decimal', false, 10, 4),
    (['news'], 'published_at', 'time', true, NULL, NULL),
    (['news'], 'symbol', 'text', false, 20, NULL),
    (['news'], 'title', 'text', true, NULL, NULL),
    (['news'], 'url', 'text', false, NULL, NULL),
    (['news'], 'sentiment_score', 'decimal', false, 5, 4),
    (['options'], 'expiry', 'date', true, NULL, NULL),
    (['options'], 'option_type', 'text', true, NULL, NULL),
    (['options'], 'strike', 'decimal', true, 12, 2),
    (['options'], 'iv', 'decimal', false, 6, 4),
    (['options'], 'delta', 'decimal', false, 8, 6),
    (['options'], 'gamma', 'decimal', false, 10, 8),
    (['options'], 'oi', 'whole', false, NULL, NULL),
    (['options'], 'spot', 'decimal', false, 12, 4)
), fields AS (
    SELECT *, json_extract_string(doc, '$.' || name) AS text, TRY_CAST(text AS DOUBLE) AS number,
           CASE shape
               WHEN 'text' THEN json_type(doc, '$.' || name) = 'VARCHAR'
               WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                                AND TRY_CAST(text AS DATE) IS NOT NULL
               WHEN 'time' THEN regexp_matches(text, '^\d{4}-\d\d-\d\d')
                                AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
               WHEN 'whole' THEN isfinite(number) AND number = floor(number)
               ELSE isfinite(number)
           END IS TRUE AS readable
    FROM records JOIN rules ON list_contains(targets, target)
    WHERE doc IS NOT NULL
), broken AS (
    SELECT line_id, item, kind, file_path, unnest([
        CASE WHEN text IS NULL AND required THEN 'required' END,
        CASE WHEN text IS NOT NULL AND NOT readable THEN 'type' END,
        CASE WHEN readable AND (
            abs(number) >= 10 ** (size - places) - 0.5 * 10 ** (-places)
            OR shape = 'whole' AND abs(number) >= 2 ** 63
            OR name = 'sentiment_score' AND abs(number) > 1
        ) THEN 'range' END,
        CASE WHEN readable AND shape = 'text' AND length(text) > size THEN 'length' END,
        CASE WHEN readable AND name = 'option_type' AND text NOT IN ('C', 'P') THEN 'domain' END,
        CASE WHEN readable AND name = 'tenant_id' AND text NOT IN (SELECT id FROM tenants)
             THEN 'unknown_tenant' END,
        CASE WHEN readable AND name = 'tenant_id' AND text IS DISTINCT FROM session_tenant
             THEN 'tenancy' END
    ]) AS reason
    FROM fields
)
SELECT * FROM broken WHERE reason IS NOT NULL
UNION
SELECT line_id, item, kind, file_path, 'malformed' FROM records WHERE doc IS NULL
