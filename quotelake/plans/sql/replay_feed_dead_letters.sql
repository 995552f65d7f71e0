WITH stored AS (
    SELECT 'provider_bars' AS table_name, bar_interval AS series, * FROM {{stored_bars}}
    UNION ALL BY NAME
    SELECT 'signals' AS table_name, signal_name AS series, * FROM {{stored_signals}}
), waiting AS (
    SELECT 'provider_bars' AS table_name, provider, upper(symbol) AS symbol, seq FROM ohlcv_feed
    UNION
    SELECT 'signals', provider, upper(symbol), seq FROM signal_feed
), places AS (
    SELECT table_name, seq,
           row_number() OVER (PARTITION BY table_name, provider, symbol ORDER BY seq DESC) AS place
    FROM waiting
)
SELECT table_name, provider, symbol, series, ts, open_price, high_price, low_price, close_price,
       volume, signal_value, score, metadata, seq, place > 100 AS replayed
FROM stored JOIN places USING (table_name, seq)
