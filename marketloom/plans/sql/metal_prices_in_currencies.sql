-- uses: closes
WITH currencies(currency, symbol) AS (VALUES ('EUR', 'EURUSD=X'), ('CNY', 'USDCNY=X'), ('RUB', 'RUB=X')),
rates AS (
    SELECT currency, price_date AS rate_date, close_price AS fx_rate
    FROM closes JOIN assets USING (asset_id) JOIN currencies USING (symbol)
), wanted AS (
    SELECT asset_id, price_date, unnest(['EUR', 'CNY', 'RUB']) AS currency, close_price
    FROM closes JOIN assets USING (asset_id) WHERE category = 'precious_metal'
)
SELECT wanted.*, rate_date, fx_rate,
    if(wanted.currency = 'EUR', close_price::DOUBLE / fx_rate, close_price::DOUBLE * fx_rate) AS local_price
FROM wanted ASOF LEFT JOIN rates ON wanted.currency = rates.currency AND price_date >= rate_date
