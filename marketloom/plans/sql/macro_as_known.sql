WITH taken AS (
    SELECT *, arg_max(obs_value, obs_id) OVER (PARTITION BY series_code, obs_date) AS final_value
    FROM macro_feed
    WHERE series_code IS NOT NULL AND obs_date IS NOT NULL AND released_on IS NOT NULL AND isfinite(obs_value)
), month_ends AS (
    SELECT last_day(DATE '2000-01-01' + to_months(n::INT)) AS month_end FROM range(300) months(n)
)
SELECT series_code, month_end, obs_date, obs_value AS known_value, final_value
FROM taken JOIN month_ends ON obs_date <= month_end AND released_on <= month_end
QUALIFY row_number() OVER (PARTITION BY series_code, month_end ORDER BY obs_date DESC, obs_id DESC) = 1
