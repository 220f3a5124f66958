-- uses: profiles
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, corr(a.change, b.change) AS correlation
FROM profiles a JOIN profiles b ON a.price_date = b.price_date AND a.asset_id < b.asset_id
GROUP BY ALL
HAVING correlation >= 0.9
