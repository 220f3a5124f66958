-- uses: peer_prices
SELECT symbol, year(price_date)::INT AS price_year, count(*) AS trading_days,
    avg(close_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_price,
    avg(silver_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_silver_price,
    avg(sp500_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_sp500_price
FROM peer_prices WHERE price_date >= DATE '2010-01-01'
GROUP BY ALL
