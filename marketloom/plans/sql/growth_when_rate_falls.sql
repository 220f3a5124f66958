-- uses: house.panels, macro_rows, closes
WITH rates AS (
    SELECT date_trunc('month', indicator_date) AS month, last(fed_rate ORDER BY indicator_date) AS rate
    FROM macro_rows GROUP BY ALL
), levels AS (
    SELECT asset_id, date_trunc('month', price_date) AS month, arg_max(close_price, price_date) AS level
    FROM closes GROUP BY ALL
), months AS (FROM levels JOIN rates USING (month))
SELECT m.asset_id, count(*) AS falling_months, count(*) FILTER (m.level > p.level) AS up_months,
    avg((m.level / p.level - 1) * 100) AS avg_return_pct
FROM months m JOIN months p ON p.asset_id = m.asset_id AND p.month = m.month - INTERVAL 1 MONTH
WHERE m.rate < p.rate
GROUP BY ALL
