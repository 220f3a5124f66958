-- uses: quotes
SELECT symbol, count(quote_date) AS quote_days, min(quote_date) AS first_date, max(quote_date) AS last_date,
    (newest - last_date)::INT AS days_behind,
    CASE WHEN quote_days = 0 THEN 'missing' WHEN listed IS NULL THEN 'unlisted'
        WHEN days_behind = 0 THEN 'current' ELSE 'behind' END AS status
FROM quotes FULL JOIN (SELECT DISTINCT symbol, true AS listed FROM watchlist WHERE symbol <> '') USING (symbol),
    (SELECT max(quote_date) AS newest FROM quotes)
GROUP BY symbol, listed, newest
