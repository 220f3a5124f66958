SELECT *,
    CASE WHEN symbol IS NULL THEN 'bad_symbol' WHEN price_date IS NULL THEN 'bad_date'
        WHEN close_price IS NULL THEN 'bad_price' ELSE 'ok' END AS status
FROM (
    SELECT line_id, batch_no,
        CASE WHEN length(s) BETWEEN 1 AND 20 THEN s END AS symbol,
        CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND d >= '0001' THEN TRY_CAST(d AS DATE) END
            AS price_date,
        CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(c AS DECIMAL(38, 24)) AS DECIMAL(15, 4)) END AS close_price
    FROM (
        SELECT line_id, batch_no, trim(symbol, ' ') AS s, trim(price_date, ' ') AS d, trim(close_price, ' ') AS c
        FROM staged_prices))
