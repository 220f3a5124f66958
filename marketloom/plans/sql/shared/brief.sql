-- uses: house.panels, macro_rows, mining_rows, prices
SELECT symbol, price_date, close_price, (close_price - previous) / nullif(previous, 0) * 100 AS change_pct,
    macro.*, mining.*,
    (SELECT coalesce(list(event_name ORDER BY event_start DESC, event_id), [])
        FROM market_events WHERE event_end IS NULL OR event_end >= DATE '2024-12-31') AS active_events
FROM assets
LEFT JOIN (
    SELECT *, lag(close_price) OVER history AS previous FROM prices
    WINDOW history AS (PARTITION BY asset_id ORDER BY price_date)
    QUALIFY lead(price_date) OVER history IS NULL) USING (asset_id)
LEFT JOIN (
    SELECT fed_rate, real_rate_calc, inflation_yoy FROM macro_rows ORDER BY indicator_date DESC LIMIT 1) macro ON true
LEFT JOIN (
    SELECT gold_mining_margin, if(mining_bull_signal = 1, 'BULL', 'BEAR') AS mining_signal
    FROM mining_rows ORDER BY record_date DESC LIMIT 1) mining ON true
