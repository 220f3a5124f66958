-- uses: quotes, observations
WITH mark AS (SELECT coalesce(max(price_date), DATE '2000-01-01') AS resume_date FROM daily_prices)
SELECT 'quote' AS feed, symbol AS series_name, quote_date AS obs_date, close_price AS obs_value, resume_date
FROM quotes, mark WHERE quote_date >= resume_date
UNION ALL
SELECT 'macro', series_code, obs_date, obs_value, resume_date FROM observations, mark WHERE obs_date >= resume_date - 40
