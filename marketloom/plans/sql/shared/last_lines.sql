-- uses: parsed_lines
-- The last valid staged line per symbol and date.
SELECT symbol, price_date, close_price FROM parsed_lines WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY line_id DESC) = 1
