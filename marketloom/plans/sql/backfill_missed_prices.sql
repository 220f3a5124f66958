-- uses: quotes
SELECT asset_id, quote_date AS price_date, TRY_CAST(close_price::VARCHAR AS DECIMAL(15, 4)) AS close_price
FROM quotes JOIN assets USING (symbol)
WHERE (category IN ('precious_metal', 'equity_index', 'currency') OR asset_id IN (SELECT asset_id FROM daily_prices))
    AND quote_date <= (SELECT max(price_date) FROM daily_prices)
    AND NOT EXISTS (FROM daily_prices AS p WHERE p.asset_id = assets.asset_id AND p.price_date = quote_date)
