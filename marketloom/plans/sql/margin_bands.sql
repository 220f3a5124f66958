-- uses: margins
SELECT symbol, (floor(mining_margin * 4) / 4)::DECIMAL(10, 2) AS band_start, mining_margin < 1 AS below_break_even,
    count(*) AS trading_days, avg(close_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_price,
    avg((later / close_price - 1) * 100) AS avg_forward_return
FROM (SELECT *, lead(close_price, 21) OVER (PARTITION BY symbol ORDER BY record_date) AS later FROM margins)
WHERE later IS NOT NULL AND mining_margin IS NOT NULL
GROUP BY ALL
