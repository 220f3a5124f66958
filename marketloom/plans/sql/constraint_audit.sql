WITH listed AS (
    SELECT 'watchlist' AS table_name, symbol, name, category, data_source, 1 AS one FROM watchlist
    UNION ALL SELECT 'assets', symbol, name, category, data_source, 1 FROM assets
), lists AS (FROM (VALUES ('watchlist'), ('assets')) names(table_name) LEFT JOIN listed USING (table_name))
SELECT table_name, 'symbol_null' AS rule_name, count(one) - count(symbol) AS violations FROM lists GROUP BY 1
UNION ALL SELECT table_name, 'symbol_repeat', count(symbol) - count(DISTINCT symbol) FROM lists GROUP BY 1
UNION ALL SELECT table_name, 'too_long', count(*) FILTER (
    length(symbol) > 20 OR length(name) > 100 OR length(category) > 50 OR length(data_source) > 50)
    FROM lists GROUP BY 1
UNION ALL SELECT 'daily_prices', 'id_repeat', count(price_id) - count(DISTINCT price_id) FROM daily_prices
UNION ALL SELECT 'daily_prices', 'key_null', count(*) FROM daily_prices WHERE asset_id IS NULL OR price_date IS NULL
UNION ALL SELECT 'daily_prices', 'asset_unknown', count(asset_id) FROM daily_prices ANTI JOIN assets USING (asset_id)
UNION ALL SELECT 'daily_prices', 'grain_repeat', count(*) - count(DISTINCT (asset_id, price_date))
    FROM daily_prices WHERE asset_id IS NOT NULL AND price_date IS NOT NULL
UNION ALL SELECT 'market_events', 'id_repeat', count(event_id) - count(DISTINCT event_id) FROM market_events
UNION ALL SELECT 'market_events', 'start_null', count(*) FROM market_events WHERE event_start IS NULL
UNION ALL SELECT 'market_events', 'end_before_start', count(*) FROM market_events WHERE event_end < event_start
UNION ALL SELECT 'market_events', 'too_long', count(*) FROM market_events
    WHERE length(event_type) > 50 OR length(event_name) > 200 OR length(region) > 100 OR length(impact_on_gold) > 20
