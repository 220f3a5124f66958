-- uses: house.panels, macro_rows, named_prices
SELECT * EXCLUDE (change), change::DECIMAL(24, 4) AS return_1m, coalesce(change > 5, false)::TINYINT AS up5pct_signal
FROM (
    SELECT symbol, indicator_date, fed_rate, treasury_10y, treasury_2y, real_rate_calc, yield_curve_10y2y,
        inflation_yoy, unemployment, m2_supply, close_price,
        ((close_price / nullif(lag(close_price, 21) OVER history, 0) - 1) * 100)::DECIMAL(38, 12) AS change
    FROM named_prices JOIN macro_rows ON indicator_date = price_date
    WINDOW history AS (PARTITION BY symbol ORDER BY price_date))
