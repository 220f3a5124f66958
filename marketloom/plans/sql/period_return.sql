-- uses: named_prices
SELECT *, (price_end - price_start)::DECIMAL(16, 4) AS absolute_return,
    ((price_end / nullif(price_start, 0) - 1) * 100)::DECIMAL(38, 12)::DECIMAL(24, 4) AS return_pct
FROM (
    SELECT r.*,
        first(close_price ORDER BY price_date) FILTER (price_date >= period_start) AS price_start,
        last(close_price ORDER BY price_date) FILTER (price_date <= period_end) AS price_end
    FROM period_requests r LEFT JOIN named_prices USING (symbol)
    GROUP BY ALL)
