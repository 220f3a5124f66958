-- uses: house.panels, macro_rows, named_prices
SELECT p.*, dollar.close_price AS dxy_index, fed_rate, treasury_10y, inflation_yoy, real_rate_calc, yield_curve_10y2y
FROM named_prices p
LEFT JOIN named_prices dollar ON dollar.symbol = 'DX-Y.NYB' AND dollar.price_date = p.price_date
LEFT JOIN macro_rows ON indicator_date = p.price_date
