-- uses: desk.panels, features
SELECT desk_id, panel_date AS signal_date, etf_signal, gold_price / nullif(silver_price, 0) AS gold_silver_ratio,
    CASE WHEN vix_index < 20 THEN 'low' WHEN vix_index >= 30 THEN 'high' WHEN vix_index IS NOT NULL THEN 'normal' END
        AS vix_regime
FROM features WHERE gold_price IS NOT NULL
