-- uses: house.panels, macro_rows, named_prices
SELECT threshold, symbol, CASE WHEN fed_rate < threshold THEN 'Fed < ' ELSE 'Fed >= ' END || threshold || '%' AS regime,
    count(*) AS trading_days,
    avg(close_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_price,
    min(close_price)::DECIMAL(15, 2) AS min_price,
    max(close_price)::DECIMAL(15, 2) AS max_price,
    avg(inflation_yoy)::DECIMAL(38, 10)::DECIMAL(8, 4) AS avg_inflation_yoy,
    avg(real_rate_calc)::DECIMAL(38, 10)::DECIMAL(8, 4) AS avg_real_rate
FROM named_prices JOIN macro_rows ON indicator_date = price_date,
    (SELECT unnest([1, 2, 3, 4, 5])::DECIMAL(6, 4) AS threshold)
WHERE fed_rate IS NOT NULL
GROUP BY ALL
