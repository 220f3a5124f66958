-- uses: features
SELECT desk_id, panel_date AS flow_date, 'GLD' AS symbol,
    TRY_CAST(gld_price::VARCHAR AS DECIMAL(15, 4)) AS etf_price,
    TRY_CAST(coalesce(gld_gold_premium, 0)::VARCHAR AS DECIMAL(8, 4)) AS gld_gold_premium,
    etf_signal
FROM features WHERE gld_price IS NOT NULL
UNION ALL
SELECT desk_id, panel_date, 'IAU', TRY_CAST(iau_price::VARCHAR AS DECIMAL(15, 4)), 0::DECIMAL(8, 4), 0::TINYINT
FROM features WHERE iau_price IS NOT NULL
