-- uses: house.panels, features, closes
SELECT symbol, price_date AS record_date, close_price,
    TRY_CAST(wti_oil::VARCHAR AS DECIMAL(10, 4)) AS wti_oil,
    TRY_CAST(brent_oil::VARCHAR AS DECIMAL(10, 4)) AS brent_oil,
    TRY_CAST(copper_price::VARCHAR AS DECIMAL(10, 4)) AS copper_price,
    TRY_CAST(mining_cost_index::VARCHAR AS DECIMAL(10, 4)) AS mining_cost_index,
    TRY_CAST(margin::VARCHAR AS DECIMAL(10, 4)) AS mining_margin,
    (margin > 2)::TINYINT AS mining_bull_signal
FROM (
    SELECT *, close_price / base / mining_cost_index AS margin
    FROM closes
    JOIN assets USING (asset_id)
    JOIN (SELECT asset_id, avg(close_price) AS base FROM closes WHERE year(price_date) = 2000 GROUP BY ALL)
        USING (asset_id)
    JOIN features ON panel_date = price_date
    WHERE category = 'precious_metal' AND mining_cost_index <> 0)
