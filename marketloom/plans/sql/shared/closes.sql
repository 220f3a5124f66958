-- uses: prices
-- Positive current closes, each with the asset's previous close and its close 21 rows later.
SELECT asset_id, price_date, close_price,
    lag(close_price) OVER history AS previous, lead(close_price, 21) OVER history AS later
FROM prices WHERE close_price > 0
WINDOW history AS (PARTITION BY asset_id ORDER BY price_date)
