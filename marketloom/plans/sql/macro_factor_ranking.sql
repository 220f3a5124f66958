-- uses: house.panels, macro_rows, closes
WITH pairs AS (
    SELECT asset_id, factor, level::DOUBLE AS level, (later > close_price::DECIMAL(30, 4) * 1.05)::INT AS flag
    FROM closes
    JOIN (FROM macro_rows UNPIVOT (level FOR factor IN (
        fed_rate, treasury_10y, treasury_2y, real_rate_calc, yield_curve_10y2y,
        inflation_yoy, unemployment, m2_supply)))
        ON indicator_date = price_date
    WHERE later IS NOT NULL
), correlations AS (
    SELECT asset_id, factor, count(*) AS pair_count,
        CASE WHEN count(*) >= 3 AND min(level) < max(level) AND min(flag) < max(flag)
            THEN round(corr(level, flag), 6) END AS correlation
    FROM pairs GROUP BY 1, 2
)
SELECT *,
    CASE WHEN correlation IS NOT NULL THEN 1 + (
        SELECT count(*) FROM correlations o WHERE o.asset_id = c.asset_id AND abs(o.correlation) > abs(c.correlation)
    ) END::INT AS factor_rank
FROM correlations c
