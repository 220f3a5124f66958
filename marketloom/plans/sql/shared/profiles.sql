-- uses: closes
-- The return, or 0, of each asset that takes part, on each of the 252 latest dates.
SELECT asset_id, price_date, coalesce(close_price / previous - 1, 0) AS change
FROM (SELECT DISTINCT asset_id FROM closes)
CROSS JOIN (SELECT DISTINCT price_date FROM daily_prices ORDER BY price_date DESC LIMIT 252)
LEFT JOIN closes USING (asset_id, price_date)
WINDOW asset AS (PARTITION BY asset_id)
QUALIFY count(previous) OVER asset >= 60 AND min(change) OVER asset < max(change) OVER asset
