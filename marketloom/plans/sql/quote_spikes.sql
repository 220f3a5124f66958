-- uses: quotes
SELECT *, close_price / nullif(usual_close, 0) AS ratio
FROM (
    SELECT symbol, quote_date, close_price, quote_id,
        if(n >= 5, median(close_price) OVER recent, median(if(n <= 21, close_price, NULL)) OVER around) AS usual_close
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_date) AS n FROM quotes)
    WINDOW recent AS (PARTITION BY symbol ORDER BY n ROWS 20 PRECEDING),
        around AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 20 PRECEDING AND 20 FOLLOWING EXCLUDE CURRENT ROW))
WHERE ratio NOT BETWEEN 0.1 AND 10 OR (usual_close = 0 AND close_price != 0)
