SELECT desk_id, panel_date AS price_date, symbol, TRY_CAST(cell::VARCHAR AS DECIMAL(15, 4)) AS close_price
FROM desk_panels UNPIVOT (cell FOR symbol IN (
    gold_price AS 'GC=F', silver_price AS 'SI=F', platinum_price AS 'PL=F', palladium_price AS 'PA=F',
    dxy_index AS 'DX-Y.NYB', sp500 AS '^GSPC', vix_index AS '^VIX',
    usd_eur AS 'EURUSD=X', usd_cny AS 'USDCNY=X', usd_rub AS 'RUB=X'))
WHERE isfinite(cell)
