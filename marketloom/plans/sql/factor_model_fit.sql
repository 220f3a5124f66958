-- uses: closes
-- Each step regresses one more factor out of the columns after it; the betas follow by back substitution.
WITH returns AS (
    SELECT asset_id,
        (close_price / lag(close_price) OVER history - 1) * 100 AS y0,
        (gold_price / lag(gold_price) OVER history - 1) * 100 AS a0,
        (dxy_index / lag(dxy_index) OVER history - 1) * 100 AS b0,
        (sp500 / lag(sp500) OVER history - 1) * 100 AS c0,
        (wti_oil / lag(wti_oil) OVER history - 1) * 100 AS d0
    FROM closes JOIN house_panel ON panel_date = price_date
    WHERE isfinite(gold_price + dxy_index + sp500 + wti_oil) AND least(gold_price, dxy_index, sp500, wti_oil) > 0
    WINDOW history AS (PARTITION BY asset_id ORDER BY price_date)
    QUALIFY y0 IS NOT NULL
), without_gold AS (
    SELECT *, y0 - ya * a0 AS y1, b0 - ba * a0 AS b1, c0 - ca * a0 AS c1, d0 - da * a0 AS d1
    FROM returns JOIN (
        SELECT asset_id, regr_slope(y0, a0) AS ya, regr_slope(b0, a0) AS ba, regr_slope(c0, a0) AS ca,
            regr_slope(d0, a0) AS da
        FROM returns GROUP BY 1 HAVING var_pop(a0) > 1e-18) USING (asset_id)
), without_dollar AS (
    SELECT *, y1 - yb * b1 AS y2, c1 - cb * b1 AS c2, d1 - db * b1 AS d2
    FROM without_gold JOIN (
        SELECT asset_id, regr_slope(y1, b1) AS yb, regr_slope(c1, b1) AS cb, regr_slope(d1, b1) AS db
        FROM without_gold GROUP BY 1 HAVING var_pop(b1) > 1e-18) USING (asset_id)
), without_equities AS (
    SELECT *, y2 - yc * c2 AS y3, d2 - dc * c2 AS d3
    FROM without_dollar JOIN (
        SELECT asset_id, regr_slope(y2, c2) AS yc, regr_slope(d2, c2) AS dc
        FROM without_dollar GROUP BY 1 HAVING var_pop(c2) > 1e-18) USING (asset_id)
), betas AS (
    SELECT asset_id, regr_slope(y3, d3) AS oil, yc - dc * oil AS equities, yb - cb * equities - db * oil AS dollar,
        ya - ba * dollar - ca * equities - da * oil AS gold
    FROM without_equities GROUP BY asset_id, ya, ba, ca, da, yb, cb, db, yc, dc
    HAVING var_pop(d3) > 1e-18 AND min(y0) < max(y0)
)
SELECT asset_id, count(*) AS obs_count, round(avg(unexplained), 8) AS intercept,
    round(gold, 8) AS beta_gold, round(dollar, 8) AS beta_dxy, round(equities, 8) AS beta_sp500,
    round(oil, 8) AS beta_oil, round(1 - var_pop(unexplained) / var_pop(y0), 8) AS r_squared
FROM (
    SELECT *, y0 - gold * a0 - dollar * b0 - equities * c0 - oil * d0 AS unexplained
    FROM returns LEFT JOIN betas USING (asset_id))
GROUP BY asset_id, gold, dollar, equities, oil HAVING count(*) >= 60
