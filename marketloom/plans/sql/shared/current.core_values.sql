-- uses: quotes, observations
SELECT 0 AS desk_id, quote_date AS panel_date, symbol, NULL AS code, close_price AS value FROM quotes
UNION ALL
SELECT 0, obs_date, NULL, series_code, obs_value FROM observations
