-- uses: quotes, entries
SELECT e.symbol, quote_date, close_price, q.symbol <> e.symbol AS from_proxy
FROM entries e JOIN quotes q ON q.symbol IN (e.symbol, e.proxy_symbol)
WHERE proxy_symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.symbol, quote_date ORDER BY from_proxy) = 1
