-- uses: last_lines
SELECT asset_id, price_date, close_price, stored_until
FROM last_lines
JOIN assets USING (symbol)
LEFT JOIN (SELECT asset_id, max(price_date) AS stored_until FROM daily_prices GROUP BY ALL) USING (asset_id)
WHERE stored_until IS NULL OR price_date > stored_until
