-- uses: quotes, entries
WITH grid AS (
    SELECT e.symbol, d.quote_date, own.close_price, own.close_price / nullif(tracked.close_price, 0) AS ratio
    FROM entries e
    CROSS JOIN (SELECT DISTINCT quote_date FROM quotes) d
    LEFT JOIN quotes own ON own.symbol = e.symbol AND own.quote_date = d.quote_date
    LEFT JOIN quotes tracked ON tracked.symbol = e.tracks_symbol AND tracked.quote_date = d.quote_date
    WHERE category = 'etf'
), medians AS (
    SELECT *, (count(ratio) OVER last_252)::INT AS ratio_count,
        CASE WHEN ratio_count >= 20 THEN median(ratio) OVER last_252 END AS median_ratio
    FROM grid WINDOW last_252 AS (PARTITION BY symbol ORDER BY quote_date ROWS 251 PRECEDING)
)
SELECT * EXCLUDE (ratio),
    TRY_CAST(coalesce((ratio / nullif(median_ratio, 0) - 1) * 100, 0)::VARCHAR AS DECIMAL(24, 4)) AS premium
FROM medians WHERE close_price IS NOT NULL
