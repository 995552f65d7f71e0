WITH closes AS (
    SELECT * FROM {{stored_bars}}
    WHERE bar_interval = '5min' AND isfinite(close_price) AND close_price > 0
), pairs AS (
    SELECT signal_name, signal_value AS x, b.close_price / a.close_price - 1 AS y,
           s.ts < TIMESTAMPTZ '2025-06-01 00:00:00Z' AS trains
    FROM {{stored_signals}} AS s
    JOIN closes AS a ON s.provider = a.provider AND s.symbol = a.symbol
                    AND a.ts = time_bucket(INTERVAL 5 MINUTE, s.ts)
    JOIN closes AS b ON s.provider = b.provider AND s.symbol = b.symbol
                    AND b.ts = a.ts + INTERVAL 5 MINUTE
    WHERE isfinite(signal_value)
), fits AS (
    SELECT signal_name, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs WHERE trains GROUP BY signal_name HAVING count(DISTINCT x) >= 5
)
SELECT signal_name, count(*) FILTER (trains) AS train_pairs,
       count(*) FILTER (NOT trains) AS test_pairs, intercept, slope,
       sqrt(avg((y - intercept - slope * x) ** 2) FILTER (NOT trains)) AS test_rmse
FROM pairs JOIN fits USING (signal_name)
GROUP BY signal_name, intercept, slope
