-- uses: finite_panels
-- Every panel row with its macro columns filled and its eight unrounded features.
WITH filled AS (
    SELECT * REPLACE (
        last_value(fed_rate IGNORE NULLS) OVER so_far AS fed_rate,
        last_value(treasury_10y IGNORE NULLS) OVER so_far AS treasury_10y,
        last_value(treasury_2y IGNORE NULLS) OVER so_far AS treasury_2y,
        last_value(cpi_index IGNORE NULLS) OVER so_far AS cpi_index,
        last_value(unemployment IGNORE NULLS) OVER so_far AS unemployment,
        last_value(m2_supply IGNORE NULLS) OVER so_far AS m2_supply),
        gld_price / nullif(gold_price, 0) AS ratio
    FROM finite_panels
    WINDOW so_far AS (PARTITION BY desk_id ORDER BY panel_date ROWS UNBOUNDED PRECEDING)
), bases AS (
    SELECT desk_id, avg(wti_oil) AS oil_base, avg(copper_price) AS copper_base, avg(gold_price) AS gold_base
    FROM finite_panels WHERE year(panel_date) = 2000 GROUP BY desk_id
), derived AS (
    SELECT *,
        (cpi_index / nullif(lag(cpi_index, 252) OVER days, 0) - 1) * 100 AS inflation_yoy,
        CASE WHEN count(ratio) OVER last_252 >= 20
            THEN (ratio / nullif(median(ratio) OVER last_252, 0) - 1) * 100 END AS gld_gold_premium,
        CASE WHEN count(gld_price) OVER last_20 = 20 AND gld_price - avg(gld_price) OVER last_20 > 1e-9
            THEN 1 ELSE 0 END::TINYINT AS etf_signal,
        0.6 * CASE WHEN wti_oil < 1 THEN 1 ELSE wti_oil END / nullif(oil_base, 0)
            + 0.4 * copper_price / nullif(copper_base, 0) AS mining_cost_index
    FROM filled LEFT JOIN bases USING (desk_id)
    WINDOW days AS (PARTITION BY desk_id ORDER BY panel_date),
        last_252 AS (PARTITION BY desk_id ORDER BY panel_date ROWS 251 PRECEDING),
        last_20 AS (PARTITION BY desk_id ORDER BY panel_date ROWS 19 PRECEDING)
)
SELECT *,
    treasury_10y - inflation_yoy AS real_rate_calc,
    treasury_10y - treasury_2y AS yield_curve_10y2y,
    gold_price / nullif(gold_base, 0) / nullif(mining_cost_index, 0) AS gold_mining_margin,
    CASE WHEN gold_mining_margin > 2 THEN 1 ELSE 0 END::TINYINT AS mining_bull_signal
FROM derived
