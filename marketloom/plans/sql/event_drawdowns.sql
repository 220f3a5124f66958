-- uses: closes, episodes
SELECT event_id, asset_id, count(*) AS trading_days, max(drawdown) AS max_drawdown_pct,
    first(price_date ORDER BY drawdown DESC, price_date) AS trough_date,
    first(peak ORDER BY drawdown DESC, price_date) AS peak_close
FROM (
    SELECT *, max(close_price) OVER (PARTITION BY event_id, asset_id ORDER BY price_date) AS peak,
        ((1 - close_price / peak) * 100)::DECIMAL(38, 12)::DECIMAL(8, 4) AS drawdown
    FROM closes JOIN episodes ON price_date BETWEEN event_start AND last_covered)
GROUP BY 1, 2
