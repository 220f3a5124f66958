-- uses: house.panels, fund_rows, closes
SELECT asset_id, coalesce(etf_signal, 0)::TINYINT AS etf_signal, vix_index < 20 AS low_vix, count(*) AS signal_days,
    count(*) FILTER (later >= close_price::DECIMAL(30, 4) * 1.05) AS surge_days,
    surge_days / signal_days AS hit_rate,
    avg((later / close_price - 1) * 100) AS avg_forward_return
FROM closes
JOIN house_panel ON panel_date = price_date
LEFT JOIN fund_rows ON flow_date = price_date AND symbol = 'GLD'
WHERE later IS NOT NULL AND isfinite(vix_index)
GROUP BY 1, 2, 3
