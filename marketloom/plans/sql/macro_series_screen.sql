-- uses: observations
WITH changes AS (
    SELECT *, level - lag(level) OVER (PARTITION BY series_code ORDER BY month) AS change
    FROM (
        SELECT series_code, date_trunc('month', obs_date)::DATE AS month, arg_max(obs_value, obs_date) AS level
        FROM observations WHERE obs_value IS NOT NULL GROUP BY ALL)
), gold AS (
    SELECT date_trunc('month', panel_date)::DATE AS month, arg_max(gold_price, panel_date) AS level
    FROM house_panel WHERE isfinite(gold_price) AND gold_price > 0 GROUP BY ALL
), gains AS (
    SELECT g.month, (n.level / g.level - 1) * 100 AS gain
    FROM gold g JOIN gold n ON n.month = g.month + INTERVAL 1 MONTH
)
SELECT series_code, count(*) AS pair_count, min(month) AS first_month, max(month) AS last_month,
    CASE WHEN max(change) - min(change) > 1e-9 AND max(gain) - min(gain) > 1e-9 THEN corr(change, gain) END
        AS correlation
FROM changes JOIN gains USING (month)
WHERE change IS NOT NULL
GROUP BY series_code HAVING count(*) >= 12
