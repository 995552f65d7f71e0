WITH compared AS (
    SELECT tenant_id, vendor, created_at IS NULL AS is_new,
           sent.open_price IS NOT DISTINCT FROM bars.open_price
           AND sent.high_price IS NOT DISTINCT FROM bars.high_price
           AND sent.low_price IS NOT DISTINCT FROM bars.low_price
           AND sent.close_price IS NOT DISTINCT FROM bars.close_price
           AND sent.volume IS NOT DISTINCT FROM bars.volume AS is_same
    FROM {{delivered_bars}} AS sent LEFT JOIN bars USING (ts, tenant_id, vendor, symbol, timeframe)
    WHERE kind = 'bars'
)
SELECT tenant_id, vendor, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new AND NOT is_same) AS changed_rows,
       count(*) FILTER (NOT is_new AND is_same) AS same_rows
FROM compared
GROUP BY ALL
