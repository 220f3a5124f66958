-- uses: margins
SELECT symbol, record_date, wti_oil, copper_price, mining_cost_index, mining_margin, mining_bull_signal, close_price,
    (avg(mining_margin) OVER last_30)::DECIMAL(38, 10)::DECIMAL(10, 4) AS margin_30d_avg
FROM margins WHERE record_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
WINDOW last_30 AS (PARTITION BY symbol ORDER BY record_date ROWS 29 PRECEDING)
