-- uses: closes
SELECT event_id, asset_id, date_before, close_before, close_at_end, recovered_on,
    (recovered_on - event_end)::INTEGER AS recovery_days
FROM (
    SELECT *, (
        SELECT min(price_date) FROM closes c
        WHERE c.asset_id = f.asset_id AND close_price >= close_before AND price_date > event_end) AS recovered_on
    FROM (
        SELECT event_id, event_end, asset_id, max(price_date) FILTER (price_date < event_start) AS date_before,
            arg_max(close_price, price_date) FILTER (price_date < event_start) AS close_before,
            arg_max(close_price, price_date) FILTER (price_date >= event_start) AS close_at_end
        FROM market_events JOIN closes ON price_date <= event_end
        WHERE lower(trim(event_type, ' ')) = 'crisis'
        GROUP BY ALL) f
    WHERE close_at_end < close_before)
