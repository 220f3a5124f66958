-- uses: predictors
SELECT *, rank() OVER (PARTITION BY symbol ORDER BY avg_return_1m DESC)::INT AS regime_rank
FROM (
    SELECT symbol, fed_rate < 2 AS low_fed, real_rate_calc < 0 AS negative_real, inflation_yoy >= 3 AS high_inflation,
        count(*) AS trading_days, avg(return_1m)::DECIMAL(38, 10)::DECIMAL(24, 4) AS avg_return_1m
    FROM predictors
    WHERE return_1m IS NOT NULL AND fed_rate IS NOT NULL AND real_rate_calc IS NOT NULL AND inflation_yoy IS NOT NULL
    GROUP BY ALL)
