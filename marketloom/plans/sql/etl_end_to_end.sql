-- uses: current.core_values, collected.panels, macro_rows, fund_rows, mining_rows, entries
SELECT table_name, symbol, row_date, measure, amount::DECIMAL(20, 4) AS amount
FROM (
    UNPIVOT (
        SELECT 'daily_prices' AS table_name, symbol, quote_date AS row_date,
            TRY_CAST(close_price::VARCHAR AS DECIMAL(15, 4)) AS close_price
        FROM quotes JOIN entries USING (symbol)
        WHERE length(symbol) <= 20 AND category IN ('precious_metal', 'equity_index', 'currency')
        UNION ALL BY NAME
        SELECT 'macro_indicators' AS table_name, '' AS symbol, * RENAME (indicator_date AS row_date) FROM macro_rows
        UNION ALL BY NAME
        SELECT 'etf_flows' AS table_name, * RENAME (flow_date AS row_date)
        FROM fund_rows WHERE symbol IN (SELECT symbol FROM entries)
        UNION ALL BY NAME
        SELECT 'energy_mining' AS table_name, '' AS symbol, * RENAME (record_date AS row_date) FROM mining_rows
    ) ON COLUMNS(* EXCLUDE (table_name, symbol, row_date, desk_id)) INTO NAME measure VALUE amount)
