-- uses: closes
SELECT request_id, count(close_price) AS trading_days, min(close_price) AS min_close, max(close_price) AS max_close,
    first(price_date ORDER BY close_price DESC, price_date) AS max_date,
    avg(close_price)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_close
FROM (SELECT DISTINCT * FROM period_requests) r
LEFT JOIN (FROM closes JOIN assets USING (asset_id)) c
    ON c.symbol = r.symbol AND price_date BETWEEN period_start AND coalesce(period_end, DATE '2024-12-31')
GROUP BY request_id
