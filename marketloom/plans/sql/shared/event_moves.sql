-- uses: closes, episodes
SELECT *, (((last_close - first_close) * 100) / first_close)::DECIMAL(38, 12)::DECIMAL(24, 4) AS gain_pct
FROM (
    SELECT event_id, event_name, is_crisis, asset_id, count(*) AS trading_days,
        arg_min(close_price, price_date) AS first_close, arg_max(close_price, price_date) AS last_close
    FROM closes JOIN episodes ON price_date BETWEEN event_start AND last_covered
    GROUP BY ALL)
