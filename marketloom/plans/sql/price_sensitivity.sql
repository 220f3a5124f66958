-- uses: dollar_and_rates
SELECT symbol, factor, pair_count,
    CASE WHEN has_line THEN if(flat, 0, round(fitted_slope, 8)) END AS slope,
    CASE WHEN has_line THEN if(flat, lowest, round(fitted_intercept, 8)) END AS intercept,
    CASE WHEN has_line AND NOT flat THEN round(fitted_r * fitted_r, 8) END AS r_squared
FROM (
    SELECT symbol, factor, count(*) AS pair_count, count(*) >= 3 AND min(level) < max(level) AS has_line,
        min(close_price) = max(close_price) AS flat, min(close_price)::DOUBLE AS lowest,
        regr_slope(close_price, level) AS fitted_slope, regr_intercept(close_price, level) AS fitted_intercept,
        corr(close_price, level) AS fitted_r
    FROM dollar_and_rates UNPIVOT (level FOR factor IN (dxy_index, real_rate_calc))
    WHERE close_price IS NOT NULL
    GROUP BY 1, 2)
