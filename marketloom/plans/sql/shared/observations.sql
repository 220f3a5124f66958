-- The current macro observation per series and date.
SELECT series_code, obs_date, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value, obs_id
FROM macro_feed
WHERE series_code IS NOT NULL AND obs_date BETWEEN DATE '1999-11-22' AND DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY series_code, obs_date ORDER BY obs_id DESC) = 1
