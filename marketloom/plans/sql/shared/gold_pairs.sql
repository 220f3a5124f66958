-- uses: closes
-- Returns in percent between the dates on which both an asset and gold closed.
SELECT c.asset_id, c.asset_id = g.asset_id AS is_gold, price_date,
    ((c.close_price::DECIMAL(38, 4) * 10000) / lag(c.close_price::DECIMAL(38, 4) * 10000) OVER history - 1) * 100 AS a,
    ((g.close_price::DECIMAL(38, 4) * 10000) / lag(g.close_price::DECIMAL(38, 4) * 10000) OVER history - 1) * 100 AS b
FROM closes c JOIN closes g USING (price_date)
WHERE g.asset_id IN (SELECT asset_id FROM assets WHERE symbol = 'GC=F')
WINDOW history AS (PARTITION BY c.asset_id ORDER BY price_date)
QUALIFY a IS NOT NULL
