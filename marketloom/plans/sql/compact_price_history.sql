-- uses: prices
SELECT *
FROM (SELECT year(price_date)::INT AS price_year, count(*) AS rows_before FROM daily_prices GROUP BY ALL)
JOIN (
    SELECT year(price_date)::INT AS price_year, count(*) AS rows_after, count(DISTINCT asset_id) AS asset_count,
        min(price_date) AS first_date, max(price_date) AS last_date, sum(close_price)::DECIMAL(30, 4) AS close_total
    FROM prices GROUP BY ALL) USING (price_year)
