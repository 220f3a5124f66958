-- uses: closes
SELECT price_date, category, side,
    row_number() OVER (
        PARTITION BY price_date, category, side ORDER BY if(side = 'best', -change_pct, change_pct), asset_id
    )::INT AS place,
    symbol, close_price, change_pct
FROM (
    SELECT * REPLACE (coalesce(category, 'unknown') AS category),
        ((close_price / previous - 1) * 100)::DECIMAL(38, 12)::DECIMAL(24, 4) AS change_pct
    FROM closes JOIN assets USING (asset_id) WHERE previous IS NOT NULL),
    (VALUES ('best'), ('worst')) sides(side)
QUALIFY place <= 5
