-- uses: house.panels, macro_rows, gold_pairs
WITH pairs AS (
    SELECT asset_id, real_rate_calc < 0 AS negative_real, a, b
    FROM gold_pairs JOIN macro_rows ON indicator_date = price_date
    WHERE NOT is_gold AND real_rate_calc IS NOT NULL
), weights AS (
    SELECT asset_id, negative_real,
        CASE WHEN min(a - b) = max(a - b) THEN 0
            ELSE greatest(0, least(1, (var_samp(a) - covar_samp(a, b)) / var_samp(a - b))) END AS gold_weight
    FROM pairs GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT asset_id, negative_real, count(*) AS pair_count, gold_weight,
    avg(gold_weight * b + (1 - gold_weight) * a) AS mix_mean,
    stddev_samp(gold_weight * b + (1 - gold_weight) * a) AS mix_stddev,
    stddev_samp(a) AS asset_stddev
FROM pairs JOIN weights USING (asset_id, negative_real)
GROUP BY asset_id, negative_real, gold_weight
