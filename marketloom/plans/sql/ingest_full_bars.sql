-- uses: quotes
SELECT *,
    coalesce(low_price > high_price OR open_price > high_price OR close_price > high_price
        OR open_price < low_price OR close_price < low_price OR volume < 0, false) AS suspect
FROM (
    SELECT asset_id, quote_date AS price_date, TRY_CAST(COLUMNS('_price$')::VARCHAR AS DECIMAL(15, 4)), volume
    FROM quotes JOIN assets USING (symbol))
