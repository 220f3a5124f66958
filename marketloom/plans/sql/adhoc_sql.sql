-- uses: dollar_and_rates
SELECT coalesce(category, 'unknown') AS category, year(price_date)::INT AS price_year,
    count(DISTINCT symbol) AS asset_count, count(*) AS price_rows,
    avg(close_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_close,
    avg(real_rate_calc)::DECIMAL(38, 10)::DECIMAL(8, 4) AS avg_real_rate
FROM dollar_and_rates JOIN assets USING (symbol)
WHERE fed_rate < 2
GROUP BY 1, 2
