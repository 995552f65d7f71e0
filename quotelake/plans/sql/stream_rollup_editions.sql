-- Each hour is worked out afresh at every refresh at which it sees another delivery.
WITH deliveries AS (
    SELECT *, date_trunc('hour', ts) AS bucket_start,
           greatest(date_trunc('hour', received_at - INTERVAL 10 MINUTE), date_trunc('hour', ts))
               + INTERVAL 70 MINUTE AS first_seen
    FROM {{accepted_bars}}
    WHERE bar_interval IN ('1min', '5min') AND isfinite(COLUMNS('_price$|volume'))
), refreshes AS (
    SELECT DISTINCT provider, symbol, bar_interval, bucket_start, first_seen AS published_at
    FROM deliveries
), seen AS (
    SELECT *
    FROM refreshes JOIN deliveries USING (provider, symbol, bar_interval, bucket_start)
    WHERE received_at < published_at
    QUALIFY row_number() OVER (
        PARTITION BY provider, symbol, bar_interval, ts, published_at ORDER BY seq DESC
    ) = 1
), hours AS (
    SELECT provider, symbol, bar_interval, bucket_start, published_at,
           list((ts, open_price, high_price, low_price, close_price, volume) ORDER BY ts) AS bars,
           first(open_price ORDER BY ts) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, last(close_price ORDER BY ts) AS close_price,
           sum(volume) AS volume, count(*) AS bar_count
    FROM seen
    GROUP BY ALL
), changed AS (
    SELECT * FROM hours
    QUALIFY bars IS DISTINCT FROM lag(bars) OVER (
        PARTITION BY provider, symbol, bar_interval, bucket_start ORDER BY published_at
    )
)
SELECT provider, symbol, bar_interval, bucket_start, published_at,
       row_number() OVER (
           PARTITION BY provider, symbol, bar_interval, bucket_start ORDER BY published_at
       )::INTEGER AS edition,
       open_price, high_price, low_price, close_price, volume, bar_count
FROM changed
