-- uses: prices
SELECT symbol, price_date, close_price FROM prices JOIN assets USING (asset_id)
