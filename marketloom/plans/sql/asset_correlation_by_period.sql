-- uses: closes
SELECT asset_id, peer, year(price_date)::INT AS price_year, count(*) AS pair_count,
    CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM (
    SELECT asset_id, peer, price_date,
        close_price / lag(close_price) OVER history - 1 AS a, level / lag(level) OVER history - 1 AS b
    FROM closes
    JOIN (FROM house_panel UNPIVOT (level FOR peer IN (gold_price, silver_price, wti_oil, dxy_index)))
        ON panel_date = price_date
    WHERE isfinite(level) AND level > 0
    WINDOW history AS (PARTITION BY asset_id, peer ORDER BY price_date))
WHERE a IS NOT NULL
GROUP BY 1, 2, 3
