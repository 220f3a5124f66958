-- uses: quotes, entries
SELECT tracks_symbol, date_trunc('month', quote_date)::DATE AS month_start, count(DISTINCT symbol) AS fund_count,
    sum(traded) AS traded_value, coalesce(sum(traded) FILTER (close_price > previous), 0) AS inflow,
    coalesce(sum(traded) FILTER (close_price < previous), 0) AS outflow,
    (inflow - outflow) / nullif(traded_value, 0) AS net_flow_share
FROM (
    SELECT symbol, quote_date, close_price, volume, close_price * volume AS traded,
        lag(close_price) OVER (PARTITION BY symbol ORDER BY quote_date) AS previous
    FROM quotes WHERE close_price > 0)
JOIN entries USING (symbol)
WHERE category = 'etf' AND tracks_symbol IS NOT NULL AND volume >= 0
GROUP BY tracks_symbol, month_start
