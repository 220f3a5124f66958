-- uses: closes
SELECT asset_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_dates,
    previous AS close_before, close_price AS close_after
FROM (SELECT *, lag(price_date) OVER (PARTITION BY asset_id ORDER BY price_date) AS previous_date FROM closes)
JOIN (SELECT DISTINCT price_date AS day FROM daily_prices) ON day > previous_date AND day < price_date
GROUP BY asset_id, price_date, previous, close_price
