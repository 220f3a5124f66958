-- uses: observations
SELECT s.series_code, spine_date, obs_value AS filled_value, obs_date AS value_date,
    (obs_value / nullif(lag(obs_value, 252) OVER (PARTITION BY s.series_code ORDER BY spine_date), 0) - 1) * 100
        AS change_252
FROM (
    FROM (SELECT DISTINCT series_code FROM observations), (SELECT DISTINCT obs_date AS spine_date FROM observations)) s
ASOF JOIN (FROM observations WHERE obs_value IS NOT NULL) o
    ON o.series_code = s.series_code AND spine_date >= obs_date
