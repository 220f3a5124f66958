-- uses: closes
SELECT asset_id, count(*) AS trading_days, count(*) FILTER (above) AS invested_days,
    count(*) FILTER (above != above_before) AS switches,
    avg(next_return) * 252 AS hold_growth, avg(if(above, next_return, 0)) * 252 AS trend_growth,
    stddev_samp(next_return) * sqrt(252) AS hold_volatility,
    stddev_samp(if(above, next_return, 0)) * sqrt(252) AS trend_volatility
FROM (
    SELECT *, lag(above) OVER (PARTITION BY asset_id ORDER BY price_date) AS above_before
    FROM (
        SELECT asset_id, price_date, close_price - avg(close_price) OVER (days ROWS 19 PRECEDING) > 1e-9 AS above,
            ln(lead(close_price) OVER days / close_price) * 100 AS next_return
        FROM closes
        WINDOW days AS (PARTITION BY asset_id ORDER BY price_date)
        QUALIFY row_number() OVER days >= 20 AND next_return IS NOT NULL))
GROUP BY asset_id
