-- uses: prices
SELECT *, (price_end - price_start)::DECIMAL(16, 4) AS absolute_return,
    ((price_end - price_start) * 100 / nullif(price_start, 0))::DECIMAL(38, 10)::DECIMAL(24, 4) AS return_pct
FROM (
    SELECT symbol, DATE '2020-01-01' AS period_start, DATE '2020-12-31' AS period_end,
        (SELECT close_price FROM prices AS p WHERE p.asset_id = a.asset_id AND price_date >= '2020-01-01'
            ORDER BY price_date LIMIT 1) AS price_start,
        (SELECT close_price FROM prices AS p WHERE p.asset_id = a.asset_id AND price_date <= '2020-12-31'
            ORDER BY price_date DESC LIMIT 1) AS price_end
    FROM assets AS a)
