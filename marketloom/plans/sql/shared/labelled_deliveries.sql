-- Every row of the quote feed, with its stripped symbol, its day and whether it is usable.
SELECT *,
    coalesce(symbol <> '' AND isfinite(close_price)
        AND quote_date >= DATE '2000-01-01' AND quote_date < DATE '2024-12-31', false) AS usable
FROM (
    SELECT * REPLACE (trim(symbol, ' ' || chr(9) || chr(13) || chr(10)) AS symbol),
        CASE WHEN regexp_full_match(left(bar_time, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(left(bar_time, 10) AS DATE) END AS quote_date,
        DATE '1970-01-01' + floor(epoch(fetched_at) / 86400)::INT AS fetch_day
    FROM quote_feed)
