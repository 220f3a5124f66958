-- uses: labelled_deliveries
-- The winning delivery per symbol and day.
SELECT * FROM labelled_deliveries WHERE usable
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY quote_id DESC) = 1
