-- uses: quotes
SELECT *, coalesce(close_price - mean_20 > 1e-9, false)::TINYINT AS trend_signal
FROM (
    SELECT symbol, quote_date, close_price,
        CASE WHEN count(close_price) OVER last_20 = 20 THEN avg(close_price) OVER last_20 END AS mean_20
    FROM (SELECT *, dense_rank() OVER (ORDER BY quote_date) AS position FROM quotes)
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY position RANGE 19 PRECEDING))
