-- uses: brief
WITH numbers AS (
    SELECT symbol, figure, if(amount < 0, '-', '') AS minus, abs(amount)::VARCHAR::DECIMAL(38, 2) AS size
    FROM (
        UNPIVOT brief
        ON close_price, change_pct, fed_rate, real_rate_calc, inflation_yoy, gold_mining_margin
        INTO NAME figure VALUE amount)
), written AS (
    SELECT symbol,
        map(list(figure), list(minus || size || '%')) AS as_percent,
        map(list(figure), list('$' || minus || format('{:,}', floor(size)::HUGEINT) || right(size::VARCHAR, 3)))
            AS as_money
    FROM numbers GROUP BY symbol
), texts AS (
    SELECT symbol, 'Tue, Dec 31 2024' AS date_text,
        if(change_pct IS NULL, 'N/A', as_money['close_price']) AS price_text,
        coalesce(if(change_pct < 0, '', '+') || as_percent['change_pct'], 'N/A') AS change_text,
        coalesce(as_percent['fed_rate'], 'N/A') AS fed_text,
        coalesce(as_percent['real_rate_calc'], 'N/A') AS real_text,
        coalesce(as_percent['inflation_yoy'], 'N/A') AS inflation_text,
        coalesce(as_money['gold_mining_margin'], 'N/A') AS margin_text,
        coalesce(mining_signal, 'N/A') AS signal_text,
        coalesce(array_to_string([
            '• ' || replace(replace(replace(coalesce(name, 'None'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            FOR name IN active_events], chr(10)), '') AS events_text
    FROM brief LEFT JOIN written USING (symbol)
)
SELECT *, concat_ws(chr(10),
    '<b>Morning brief: ' || replace(replace(replace(symbol, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</b> '
        || date_text,
    '', '<b>Price</b>', price_text || ' ' || change_text,
    '', '<b>Macro</b>', 'Fed rate: ' || fed_text, 'Real rate: ' || real_text, 'Inflation: ' || inflation_text,
    '', '<b>Mining</b>', 'Margin: ' || margin_text, 'Signal: ' || signal_text,
    chr(10) || '<b>Active events</b>' || chr(10) || nullif(events_text, '')) AS message
FROM texts
