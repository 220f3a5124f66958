-- uses: event_moves
SELECT event_id, count(asset_id) AS metal_count,
    count(*) FILTER (last_close > first_close) AS rose_count,
    count(*) FILTER (last_close < first_close) AS fell_count,
    CASE WHEN rose_count > fell_count THEN 'positive' WHEN rose_count < fell_count THEN 'negative'
        WHEN metal_count > 0 THEN 'neutral' END AS observed,
    lower(trim(impact_on_gold, ' ')) AS stated,
    observed = stated AS agrees
FROM market_events
LEFT JOIN (FROM event_moves JOIN assets USING (asset_id) WHERE category = 'precious_metal' AND trading_days >= 2)
    USING (event_id)
GROUP BY event_id, impact_on_gold
