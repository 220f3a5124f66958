-- uses: gold_pairs
SELECT asset_id, price_date,
    CASE WHEN min(a) OVER last_63 < max(a) OVER last_63 AND min(b) OVER last_63 < max(b) OVER last_63
        THEN corr(a, b) OVER last_63 END AS correlation,
    CASE WHEN min(b) OVER last_63 < max(b) OVER last_63 THEN regr_slope(a, b) OVER last_63 END AS beta
FROM gold_pairs
WINDOW last_63 AS (PARTITION BY asset_id ORDER BY price_date ROWS 62 PRECEDING)
QUALIFY count(*) OVER last_63 = 63
