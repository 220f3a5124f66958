-- Market events with the last day that they cover.
SELECT *, coalesce(event_end, DATE '2024-12-31') AS last_covered, lower(trim(event_type, ' ')) = 'crisis' AS is_crisis
FROM market_events
