-- uses: quotes, named_prices
WITH days AS (
    SELECT symbol, price_date,
        CASE WHEN quoted IS NULL THEN 'stored_only'
            WHEN is_stored THEN if(abs(close_price::DOUBLE - quoted) <= 0.00005, 'same', 'differing')
            WHEN price_date <= (SELECT max(price_date) FROM daily_prices) THEN 'missed' ELSE 'pending' END AS heading
    FROM (SELECT *, true AS is_stored FROM named_prices)
    FULL JOIN (SELECT symbol, quote_date AS price_date, close_price AS quoted FROM quotes) USING (symbol, price_date)
)
SELECT symbol,
    count(*) FILTER (heading = 'same') AS same_days,
    count(*) FILTER (heading = 'differing') AS differing_days,
    count(*) FILTER (heading = 'stored_only') AS stored_only_days,
    count(*) FILTER (heading = 'missed') AS missed_days,
    count(*) FILTER (heading = 'pending') AS pending_days,
    min(price_date) FILTER (heading IN ('differing', 'missed')) AS first_problem_date
FROM assets LEFT JOIN days USING (symbol)
GROUP BY symbol
