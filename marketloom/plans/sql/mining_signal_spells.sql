-- uses: margins
SELECT symbol, min(record_date) AS spell_start, max(record_date) AS spell_end, count(*) AS spell_rows,
    if(mining_bull_signal = 1, 'BULL', 'BEAR') AS mining_signal, max(mining_margin) AS peak_margin,
    ((arg_max(close_price, record_date) / arg_min(close_price, record_date) - 1) * 100)::DECIMAL(38, 12)::DECIMAL(24, 4)
        AS return_pct,
    spell_end = max(newest) AS ongoing
FROM (
    SELECT *, max(record_date) OVER (PARTITION BY symbol) AS newest,
        row_number() OVER (PARTITION BY symbol ORDER BY record_date)
            - row_number() OVER (PARTITION BY symbol, mining_bull_signal ORDER BY record_date) AS island
    FROM margins)
GROUP BY symbol, mining_bull_signal, island
