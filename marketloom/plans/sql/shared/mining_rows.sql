-- uses: features, rounded_features
SELECT desk_id, panel_date AS record_date,
    TRY_CAST(wti_oil::VARCHAR AS DECIMAL(10, 4)) AS wti_oil,
    TRY_CAST(brent_oil::VARCHAR AS DECIMAL(10, 4)) AS brent_oil,
    TRY_CAST(copper_price::VARCHAR AS DECIMAL(10, 4)) AS copper_price,
    r.mining_cost_index, r.gold_mining_margin, r.mining_bull_signal
FROM features f JOIN rounded_features r USING (desk_id, panel_date)
WHERE f.wti_oil IS NOT NULL AND f.mining_cost_index IS NOT NULL AND f.gold_mining_margin IS NOT NULL
