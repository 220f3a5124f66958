-- Each symbol's first watchlist entry.
SELECT * FROM watchlist WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY entry_id) = 1
