SELECT provider, symbol, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS dropped_rows, min(seq) FILTER (kept) AS oldest_kept_seq,
       max(seq) AS newest_kept_seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, symbol ORDER BY seq DESC) <= 100 AS kept
    FROM (SELECT DISTINCT seq, provider, upper(symbol) AS symbol FROM signal_feed)
)
GROUP BY ALL
