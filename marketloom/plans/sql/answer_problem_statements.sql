-- uses: price_sensitivity, event_excesses, macro_factor_ranking, asset_correlation_by_period, brief
WITH gold AS (SELECT asset_id, symbol FROM assets WHERE symbol = 'GC=F')
SELECT 1 AS question_no, factor AS item, slope AS amount FROM price_sensitivity JOIN gold USING (symbol)
UNION ALL
SELECT 2, event_id::VARCHAR, excess_over_sp500::DOUBLE
FROM event_excesses JOIN gold USING (asset_id) JOIN market_events USING (event_id)
WHERE lower(trim(event_type, ' ')) = 'geopolitical'
UNION ALL
SELECT 3, factor, correlation FROM macro_factor_ranking JOIN gold USING (asset_id)
UNION ALL
SELECT 4, peer || ':' || price_year, correlation
FROM asset_correlation_by_period JOIN gold USING (asset_id) WHERE peer != 'gold_price'
UNION ALL
SELECT 5, symbol, close_price::DOUBLE FROM brief JOIN gold USING (symbol)
