-- uses: house.panels, mining_rows, named_prices, episodes
WITH mining_days AS (
    SELECT mining_rows.* EXCLUDE (desk_id), close_price AS gold_price
    FROM mining_rows JOIN named_prices ON price_date = record_date AND symbol = 'GC=F'
)
SELECT 'view' AS served_by, record_date, event_id, mining_days.* EXCLUDE (record_date),
    event_name, event_type, impact_on_gold
FROM mining_days LEFT JOIN episodes ON record_date BETWEEN event_start AND last_covered
UNION ALL BY NAME
SELECT 'procedure' AS served_by, *,
    (avg(gold_mining_margin) OVER last_30)::DECIMAL(38, 10)::DECIMAL(10, 4) AS margin_30d_avg
FROM mining_days WHERE record_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
WINDOW last_30 AS (ORDER BY record_date ROWS 29 PRECEDING)
