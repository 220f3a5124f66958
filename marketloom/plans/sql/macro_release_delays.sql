SELECT series_code, count(*) AS observations, max(obs_date) AS last_date,
    avg(delay) AS avg_delay_days, max(delay)::INTEGER AS max_delay_days,
    count(*) FILTER (delay > 40) AS late_observations,
    count(*) FILTER (versions[1] != versions[-1]) AS revised_observations,
    max(abs(versions[1] - versions[-1])) AS max_revision
FROM (
    SELECT series_code, obs_date, min(released_on - obs_date) AS delay, list(obs_value ORDER BY obs_id) AS versions
    FROM macro_feed
    WHERE series_code IS NOT NULL AND obs_date IS NOT NULL AND isfinite(obs_value)
    GROUP BY series_code, obs_date)
GROUP BY series_code
