-- uses: peer_prices, episodes
SELECT event_id, symbol, price_date, event_name, event_type, region, impact_on_gold, event_start, event_end,
    close_price, sp500_price
FROM peer_prices JOIN episodes ON price_date BETWEEN event_start AND last_covered
