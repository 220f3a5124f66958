-- uses: last_lines, prices
SELECT asset_id, price_date, coalesce(line.close_price, old.close_price) AS close_price, old.close_price AS old_close,
    CASE WHEN old.price_id IS NULL THEN 'inserted' WHEN line.close_price IS NULL THEN 'kept'
        WHEN line.close_price = old.close_price THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (FROM last_lines JOIN assets USING (symbol)) line FULL JOIN prices old USING (asset_id, price_date)
