SELECT desk_id, panel_date,
    max(value) FILTER (symbol = 'GC=F') AS gold_price,
    max(value) FILTER (symbol = 'SI=F') AS silver_price,
    max(value) FILTER (symbol = 'PL=F') AS platinum_price,
    max(value) FILTER (symbol = 'PA=F') AS palladium_price,
    max(value) FILTER (symbol = 'DX-Y.NYB') AS dxy_index,
    max(value) FILTER (symbol = '^GSPC') AS sp500,
    max(value) FILTER (symbol = '^VIX') AS vix_index,
    max(value) FILTER (symbol = 'EURUSD=X') AS usd_eur,
    max(value) FILTER (symbol = 'USDCNY=X') AS usd_cny,
    max(value) FILTER (symbol = 'RUB=X') AS usd_rub,
    max(value) FILTER (symbol = 'GLD') AS gld_price,
    max(value) FILTER (symbol = 'IAU') AS iau_price,
    max(value) FILTER (symbol = 'CL=F') AS wti_oil,
    coalesce(max(value) FILTER (symbol = 'BZ=F'), wti_oil) AS brent_oil,
    max(value) FILTER (symbol = 'HG=F') AS copper_price,
    max(value) FILTER (code = 'FEDFUNDS') AS fed_rate,
    max(value) FILTER (code = 'DGS10') AS treasury_10y,
    max(value) FILTER (code = 'DGS2') AS treasury_2y,
    max(value) FILTER (code = 'CPIAUCSL') AS cpi_index,
    max(value) FILTER (code = 'UNRATE') AS unemployment,
    max(value) FILTER (code = 'M2SL') AS m2_supply,
    max(value) FILTER (code = 'PPIACO') AS ppi
FROM core_values
WHERE symbol IN ('GC=F', 'SI=F', 'PL=F', 'PA=F', 'DX-Y.NYB', '^GSPC', '^VIX', 'EURUSD=X', 'USDCNY=X', 'RUB=X',
        'GLD', 'IAU', 'CL=F', 'BZ=F', 'HG=F')
    OR code IN ('FEDFUNDS', 'DGS10', 'DGS2', 'CPIAUCSL', 'UNRATE', 'M2SL', 'PPIACO')
GROUP BY desk_id, panel_date
