-- uses: features
-- A double is rounded by way of its shortest text, so that 1.00005 counts as the tie that it is written as.
SELECT desk_id, panel_date,
    TRY_CAST(inflation_yoy::VARCHAR AS DECIMAL(8, 4)) AS inflation_yoy,
    TRY_CAST(real_rate_calc::VARCHAR AS DECIMAL(8, 4)) AS real_rate_calc,
    TRY_CAST(yield_curve_10y2y::VARCHAR AS DECIMAL(8, 4)) AS yield_curve_10y2y,
    TRY_CAST(gld_gold_premium::VARCHAR AS DECIMAL(8, 4)) AS gld_gold_premium,
    etf_signal,
    TRY_CAST(mining_cost_index::VARCHAR AS DECIMAL(10, 4)) AS mining_cost_index,
    TRY_CAST(gold_mining_margin::VARCHAR AS DECIMAL(10, 4)) AS gold_mining_margin,
    mining_bull_signal
FROM features
