-- uses: margins, episodes
SELECT symbol, record_date, event_id, wti_oil, brent_oil, copper_price, mining_cost_index, mining_margin,
    mining_bull_signal, close_price, event_name, event_type, impact_on_gold
FROM margins LEFT JOIN episodes ON record_date BETWEEN event_start AND last_covered
