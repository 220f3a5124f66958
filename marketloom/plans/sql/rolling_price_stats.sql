-- uses: closes
SELECT asset_id, price_date, close_price,
    avg(close_price) OVER (history ROWS 29 PRECEDING) AS mean_30,
    CASE WHEN row_number() OVER history >= 20
        THEN median(close_price::DOUBLE) OVER (history ROWS 251 PRECEDING) END AS median_252,
    (close_price / lag(close_price, 252) OVER history - 1) * 100 AS change_252
FROM closes WINDOW history AS (PARTITION BY asset_id ORDER BY price_date)
