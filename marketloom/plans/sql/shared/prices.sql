-- The current row per asset and date.
SELECT * FROM daily_prices
QUALIFY row_number() OVER (PARTITION BY asset_id, price_date ORDER BY price_id DESC) = 1
