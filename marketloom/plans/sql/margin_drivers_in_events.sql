-- uses: margins, episodes
SELECT symbol, in_crisis, count(*) AS trading_days,
    avg(wti_oil)::DECIMAL(38, 10)::DECIMAL(15, 2) AS avg_oil,
    avg(mining_cost_index)::DECIMAL(38, 10)::DECIMAL(10, 4) AS avg_cost_index,
    avg(mining_margin)::DECIMAL(38, 10)::DECIMAL(10, 4) AS avg_margin,
    CASE WHEN regr_count(wti_oil, mining_margin) >= 3
        AND least(regr_sxx(wti_oil, mining_margin), regr_syy(wti_oil, mining_margin)) > 1e-12
        THEN corr(wti_oil, mining_margin) END AS oil_margin_corr,
    CASE WHEN regr_count(mining_cost_index, mining_margin) >= 3
        AND least(regr_sxx(mining_cost_index, mining_margin), regr_syy(mining_cost_index, mining_margin)) > 1e-12
        THEN corr(mining_cost_index, mining_margin) END AS cost_margin_corr
FROM (
    SELECT *, EXISTS (FROM episodes WHERE is_crisis AND record_date BETWEEN event_start AND last_covered) AS in_crisis
    FROM margins)
GROUP BY 1, 2
