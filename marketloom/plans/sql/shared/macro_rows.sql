-- uses: features, rounded_features
SELECT desk_id, panel_date AS indicator_date,
    TRY_CAST(fed_rate::VARCHAR AS DECIMAL(6, 4)) AS fed_rate,
    TRY_CAST(treasury_10y::VARCHAR AS DECIMAL(6, 4)) AS treasury_10y,
    TRY_CAST(treasury_2y::VARCHAR AS DECIMAL(6, 4)) AS treasury_2y,
    TRY_CAST(cpi_index::VARCHAR AS DECIMAL(10, 4)) AS cpi_index,
    TRY_CAST(unemployment::VARCHAR AS DECIMAL(6, 4)) AS unemployment,
    TRY_CAST(m2_supply::VARCHAR AS DECIMAL(20, 4)) AS m2_supply,
    r.inflation_yoy, r.real_rate_calc, r.yield_curve_10y2y
FROM features f JOIN rounded_features r USING (desk_id, panel_date)
WHERE f.fed_rate IS NOT NULL
