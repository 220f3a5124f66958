-- uses: quotes, entries
SELECT symbol, quote_date, close_price, lag(quote_date, 63) OVER history AS base_date,
    (close_price / nullif(lag(close_price, 63) OVER history, 0) - 1) * 100 AS return_3m
FROM quotes JOIN entries USING (symbol) WHERE category = 'etf'
WINDOW history AS (PARTITION BY symbol ORDER BY quote_date)
