-- uses: house.panels, macro_rows, fund_rows, mining_rows
SELECT 'assets' AS table_name, 1 AS list_position, count(*) AS row_count,
    NULL::DATE AS first_date, NULL::DATE AS last_date
FROM assets
UNION ALL SELECT 'daily_prices', 2, count(*), min(price_date), max(price_date) FROM daily_prices
UNION ALL SELECT 'energy_mining', 3, count(*), min(record_date), max(record_date) FROM mining_rows
UNION ALL SELECT 'etf_flows', 4, count(*), min(flow_date), max(flow_date) FROM fund_rows JOIN assets USING (symbol)
UNION ALL SELECT 'macro_indicators', 5, count(*), min(indicator_date), max(indicator_date) FROM macro_rows
UNION ALL SELECT 'market_events', 6, count(*), min(event_start), max(event_start) FROM market_events
