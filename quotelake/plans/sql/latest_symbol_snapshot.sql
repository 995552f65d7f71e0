WITH filings AS (
    SELECT * FROM fundamentals
    QUALIFY row_number() OVER (PARTITION BY tenant_id, vendor, symbol ORDER BY as_of DESC) = 1
), coverage AS (
    SELECT tenant_id, vendor, symbol, count(*) AS stories, avg(sentiment_score) AS avg_sentiment
    FROM news
    WHERE published_at >= TIMESTAMPTZ '2025-06-24 00:00:00Z'
    GROUP BY ALL
)
SELECT prices.*, as_of, eps, net_income, coalesce(stories, 0) AS news_count, avg_sentiment
FROM {{latest_prices}} AS prices
LEFT JOIN filings USING (tenant_id, vendor, symbol)
LEFT JOIN coverage USING (tenant_id, vendor, symbol)
