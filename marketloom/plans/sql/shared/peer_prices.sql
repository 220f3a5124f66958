-- uses: named_prices
SELECT p.*,
    (SELECT close_price FROM named_prices WHERE symbol = 'SI=F' AND price_date = p.price_date) AS silver_price,
    (SELECT close_price FROM named_prices WHERE symbol = 'DX-Y.NYB' AND price_date = p.price_date) AS dxy_index,
    (SELECT close_price FROM named_prices WHERE symbol = '^GSPC' AND price_date = p.price_date) AS sp500_price,
    (SELECT close_price FROM named_prices WHERE symbol = '^VIX' AND price_date = p.price_date) AS vix_index
FROM named_prices p
