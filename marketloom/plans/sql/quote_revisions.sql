-- uses: labelled_deliveries
SELECT symbol, count(*) AS deliveries, count(DISTINCT quote_date) AS quote_days,
    count(*) FILTER (close_price <> preceding_close) AS changes,
    count(DISTINCT quote_date) FILTER (first_close <> last_close) AS revised_days,
    max(abs(last_close - first_close)) AS max_revision,
    max(quote_date) FILTER (first_close <> last_close) AS last_revised_date
FROM (
    SELECT *, lag(close_price) OVER (day ORDER BY quote_id) AS preceding_close,
        arg_min(close_price, quote_id) OVER day AS first_close, arg_max(close_price, quote_id) OVER day AS last_close
    FROM (SELECT DISTINCT symbol, quote_date, quote_id, close_price FROM labelled_deliveries WHERE usable)
    WINDOW day AS (PARTITION BY symbol, quote_date))
GROUP BY symbol
