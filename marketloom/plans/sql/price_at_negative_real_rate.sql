-- uses: dollar_and_rates
SELECT symbol, count(*) AS trading_days, min(price_date) AS first_date, max(price_date) AS last_date,
    avg(close_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_price,
    avg(real_rate_calc)::DECIMAL(38, 10)::DECIMAL(8, 4) AS avg_real_rate
FROM dollar_and_rates WHERE real_rate_calc < 0
GROUP BY symbol
