-- uses: closes
WITH bars AS (
    SELECT asset_id, date_trunc('month', price_date)::DATE AS month_start, count(*)::INT AS trading_days,
        arg_min(close_price, price_date) AS first_close, max(close_price) AS high_close,
        min(close_price) AS low_close, arg_max(close_price, price_date) AS last_close
    FROM closes GROUP BY ALL
)
SELECT b.*, ((b.last_close / p.last_close - 1) * 100)::DECIMAL(38, 12)::DECIMAL(24, 4) AS return_pct
FROM bars b LEFT JOIN bars p ON p.asset_id = b.asset_id AND p.month_start = b.month_start - INTERVAL 1 MONTH
