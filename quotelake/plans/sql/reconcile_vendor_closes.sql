WITH matches AS (
    SELECT tenant_id, symbol, timeframe, ts, a.vendor AS vendor_a, b.vendor AS vendor_b,
           abs(a.close_price - b.close_price) AS difference
    FROM bars AS a JOIN bars AS b USING (tenant_id, symbol, timeframe, ts)
    WHERE a.vendor < b.vendor AND difference IS NOT NULL
)
SELECT tenant_id, symbol, timeframe, vendor_a, vendor_b, count(*) AS matched_bars,
       count(*) FILTER (difference > 0) AS differing_bars, max(difference) AS max_difference,
       first(ts ORDER BY difference DESC, ts) AS worst_ts
FROM matches
GROUP BY ALL
