-- uses: event_moves
WITH benchmarks AS (
    SELECT event_id, series,
        ((arg_max(level, panel_date) / arg_min(level, panel_date) - 1) * 100)::VARCHAR::DECIMAL(24, 4) AS gain_pct
    FROM (FROM house_panel UNPIVOT (level FOR series IN (sp500, wti_oil)))
    JOIN episodes ON panel_date BETWEEN event_start AND last_covered
    WHERE isfinite(level) AND level > 0
    GROUP BY 1, 2
)
SELECT m.event_id, asset_id, m.gain_pct AS asset_return, equity.gain_pct AS sp500_return, oil.gain_pct AS oil_return,
    (m.gain_pct - equity.gain_pct)::DECIMAL(24, 4) AS excess_over_sp500,
    (m.gain_pct - oil.gain_pct)::DECIMAL(24, 4) AS excess_over_oil, is_crisis
FROM event_moves m
LEFT JOIN benchmarks equity ON equity.event_id = m.event_id AND equity.series = 'sp500'
LEFT JOIN benchmarks oil ON oil.event_id = m.event_id AND oil.series = 'wti_oil'
