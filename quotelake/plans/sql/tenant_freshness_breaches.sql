WITH settings AS (
    SELECT id AS tenant_id,
           list_filter(api_config, lambda e: e.config_key = 'data_freshness') AS entries,
           TRY_CAST(entries[1].config_value AS JSON) AS doc,
           unnest(['bars', 'fundamentals', 'news', 'options_snap']) AS table_name,
           unnest(['$.price_ttl', '$.fundamental_ttl', '$.news_ttl', '$.options_ttl']) AS member,
           unnest([300, 3600, 900, 600]) AS fallback
    FROM tenants
), newest AS (
    SELECT table_name, tenant_id, vendor, symbol, max(time) AS latest_time,
           (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00Z') - epoch_us(max(time))) / 1e6 AS age
    FROM {{facts}}
    GROUP BY table_name, tenant_id, vendor, symbol
)
SELECT table_name, tenant_id, vendor, symbol, latest_time,
       CASE WHEN json_type(doc, member) IN ('UBIGINT', 'BIGINT')
            THEN json_extract(doc, member)::BIGINT ELSE fallback END AS ttl_s,
       floor(age)::BIGINT AS age_s
FROM newest JOIN settings USING (tenant_id, table_name)
WHERE age > ttl_s
